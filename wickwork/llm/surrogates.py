"""Pseudonymize PII with keyed surrogates that are consistent across the corpus.

Each surrogate is derived from a secret key, the entity and an attempt number. The first attempt almost always succeeds.
Spark checks the candidates for collisions with each other and with every real entity in the corpus, and retries those
that collide. Only keyed digests are shuffled or staged, never the PII itself.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wickwork.llm import batches, entities, names
from wickwork.operators.columns import make_unique_column_name
from wickwork.operators.skew import materialize_lookup, join_lookup
from wickwork.sources.files import stage

_ENTITY_KEY = ("kind", "digest", "shape")
_MENTIONS_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "kind": pa.string(),
        "digest": pa.binary(),
        "shape": pa.string(),
    }
)
_REWRITTEN_SCHEMA = (
    "text string, entities array<struct<kind: string, start: int, end: int>>"
)
# After this many collisions, treat the format as exhausted and make the surrogate one character longer.
_ATTEMPTS_PER_LENGTH = 12


class SurrogateGenerator:
    """Generates deterministic surrogates from a secret key."""

    def __init__(self, key: bytes) -> None:
        self._key = key
        # Map known given names through a keyed cyclic permutation per script and gender, so they never collide.
        self._next_names = {}
        for given_names in names.GIVEN_NAMES.values():
            cycle = sorted(
                (self.digest("given_name", name.lower()), name.lower())
                for name in given_names
            )
            self._next_names |= {
                digest: cycle[i - 1][1] for i, (digest, _) in enumerate(cycle)
            }

    def digest(self, kind: str, value: str) -> bytes:
        """Return the HMAC digest that identifies an entity outside the task that read it."""
        return hmac.digest(self._key, f"{kind}:{value}".encode(), "sha256")[:16]

    def entity(self, mention: entities.Mention) -> tuple[str, bytes, str]:
        """Return the ``(kind, digest, shape)`` key shared by all mentions of an entity."""
        return mention.kind, self.digest(mention.kind, mention.value), mention.shape

    def draw(self, kind: str, digest: bytes, shape: str, attempt: int) -> str:
        """Generate an entity's candidate surrogate for the given attempt."""
        if attempt == 0 and digest in self._next_names:
            return self._next_names[digest]
        blocks = (
            hmac.digest(self._key, b"%b %d %d" % (digest, attempt, counter), "sha512")
            for counter in count()
        )
        random_ints = (
            int.from_bytes(block[i : i + 4])
            for block in blocks
            for i in range(0, len(block), 4)
        )

        def choose(options: Sequence) -> object:
            return options[next(random_ints) % len(options)]

        return entities.generate_surrogate(
            kind, shape, choose, attempt // _ATTEMPTS_PER_LENGTH
        )

    def propose(
        self, record_batches: Iterator[pa.RecordBatch], attempt: int
    ) -> Iterator[pa.RecordBatch]:
        """Append ``claim``, the candidate surrogate's digest, and ``swap``, whether it is a known given name swap."""
        for batch in record_batches:
            entity_keys = list(zip(*(batch[name].to_pylist() for name in _ENTITY_KEY)))
            claims = [
                self.digest(kind, self.draw(kind, digest, shape, attempt))
                for kind, digest, shape in entity_keys
            ]
            is_swap = [
                attempt == 0 and digest in self._next_names
                for _, digest, _ in entity_keys
            ]
            yield batch.append_column("claim", pa.array(claims)).append_column(
                "swap", pa.array(is_swap)
            )

    def rewrite(self, text: str, attempts: dict[tuple, int]) -> dict:
        """Return the pseudonymized text and the spans of its surrogates. The text is ``None`` if it has no PII."""
        parts, spans, input_pos, output_pos = [], [], 0, 0
        for mention in entities.find_mentions(text):
            entity = self.entity(mention)
            surrogate = self.draw(*entity, attempts.get(entity, 0))
            replacement = entities.apply_original_format(
                text[mention.start : mention.end], mention.kind, surrogate
            )
            parts += [text[input_pos : mention.start], replacement]
            output_pos += mention.start - input_pos + len(replacement)
            spans.append(
                {
                    "kind": mention.kind,
                    "start": output_pos - len(replacement),
                    "end": output_pos,
                }
            )
            input_pos = mention.end
        return {
            "text": "".join([*parts, text[input_pos:]]) if spans else None,
            "entities": spans,
        }


def with_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in ``text`` with surrogates, and add or replace ``entities`` with each one's kind and span.

    Detects email, IP and street addresses; phone, card, social security and bank account numbers; private keys;
    credentials; and names that follow a title or start with a known given name. A surrogate preserves the kind, format,
    case and script of the original, has valid check digits if the original did, and preserves the gender of names.

    An entity maps to the same surrogate in every document, regardless of formatting. Distinct entities get distinct
    surrogates, and no surrogate matches a real entity in the corpus, except that known given names are swapped with
    each other. Spans are zero-based, end-exclusive code point offsets.

    Texts without PII, including null and empty ones, are unchanged and have no entities. All rows and all other
    columns are preserved. ``docs`` is scanned twice.
    """
    generator = SurrogateGenerator(key)
    row_key = F.xxhash64("doc_id", "text")

    def detect_mentions(record_batches):
        for batch in batches.split_batches(record_batches, "text"):
            mention_rows = {
                (batch["row"][index].as_py(), *generator.entity(mention))
                for index, text in _find_pii_candidates(batch["text"])
                for mention in entities.find_mentions(text)
            }
            yield pa.RecordBatch.from_struct_array(
                pa.array(mention_rows, pa.struct(_MENTIONS_SCHEMA))
            )

    texts = docs.select(row_key.alias("row"), "text")
    mentions = stage(
        texts.mapInArrow(
            detect_mentions, "row bigint, kind string, digest binary, shape string"
        )
    )
    # Attempts are keyed by entity, not by row, so a row key collision only gives a row a few unused entries.
    retried = join_lookup(
        mentions,
        _resolve_collisions(mentions.select(*_ENTITY_KEY).distinct(), generator),
        _ENTITY_KEY,
        ["row"],
    )
    attempts_by_row = retried.groupBy("row").agg(
        F.collect_set(F.struct(*_ENTITY_KEY, "attempt"))
    )

    result_type = StructType.fromDDL(_REWRITTEN_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def rewrite_batch(texts, attempts):
        results = [{"text": None, "entities": []}] * len(texts)
        for index, text in _find_pii_candidates(texts):
            by_entity = {
                tuple(map(entry.get, _ENTITY_KEY)): entry["attempt"]
                for entry in attempts[index].as_py() or ()
            }
            results[index] = generator.rewrite(text, by_entity)
        return pa.array(results, arrow_type)

    row_col, attempts_col, result_col = (
        make_unique_column_name(docs, name) for name in ("row", "attempts", "result")
    )
    joined = docs.join(
        materialize_lookup(attempts_by_row.toDF(row_col, attempts_col)),
        row_key == F.col(row_col),
        "left",
    )
    rewritten = joined.withColumn(
        result_col, F.arrow_udf(rewrite_batch, result_type)("text", attempts_col)
    )
    columns = {
        "text": F.coalesce(f"{result_col}.text", "text"),
        "entities": F.col(f"{result_col}.entities"),
    }
    return rewritten.withColumns(columns).drop(row_col, attempts_col, result_col)


def _find_pii_candidates(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for texts that may contain PII, using one regex prefilter over the whole batch."""
    is_candidate = pc.fill_null(
        pc.match_substring_regex(texts, entities.PREFILTER_PATTERN), False
    )
    for index in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)).tolist():
        yield index, texts[index].as_buffer().to_pybytes().decode(errors="replace")


def _resolve_collisions(
    distinct_entities: DataFrame, generator: SurrogateGenerator
) -> DataFrame:
    """Return the entities whose first surrogate collides, each with its first collision-free ``attempt``."""
    pending = distinct_entities
    reserved = distinct_entities.selectExpr("digest AS claim")
    schema = "kind string, digest binary, shape string, claim binary, swap boolean"
    claim_window = Window.partitionBy("claim").orderBy(
        F.desc("swap"), "digest", "shape"
    )
    resolved_dfs = []
    for attempt in count():
        claims = pending.mapInArrow(
            lambda record_batches, attempt=attempt: generator.propose(
                record_batches, attempt
            ),
            schema,
        )
        checked = claims.join(
            reserved.distinct().withColumn("taken", F.lit(True)), "claim", "left"
        )
        is_accepted = (F.row_number().over(claim_window) == 1) & (
            F.col("swap") | F.col("taken").isNull()
        )
        results = stage(
            checked.select(
                *_ENTITY_KEY,
                "claim",
                is_accepted.alias("stands"),
                F.lit(attempt).alias("attempt"),
            )
        )
        resolved_dfs.append(
            results.where("stands AND attempt > 0").select(*_ENTITY_KEY, "attempt")
        )
        pending = results.where("NOT stands").select(*_ENTITY_KEY)
        reserved = reserved.union(results.where("stands").select("claim"))
        if pending.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
