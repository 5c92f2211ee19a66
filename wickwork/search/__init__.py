"""Log search by position, id, text and embedding."""
