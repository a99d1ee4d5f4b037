"""Replace personal data (PII) with surrogates that preserve referential integrity across a corpus.

Each entity gets the same surrogate in all documents, no two entities share one, and no surrogate equals
a real value of the same kind in the corpus. Collisions are resolved on the table of distinct entities.
Only documents with mentions are materialized and joined; the others pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.columns import aliased_columns, is_in, union_by_name
from lendlake.llm.entities import Mention, find_mentions
from lendlake.llm.surrogates import (
    ATTEMPTS_PER_LENGTH,
    NAME_KINDS,
    replace_mentions,
    generate_surrogate,
)
from lendlake.llm.tasks import (
    ship_package,
    make_sliced_udf,
    force_repartition,
    sanitize_text,
)
from lendlake.storage.workspace import materialize

MAX_BROADCAST_DIGESTS = 1_000_000

_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string>>"
_MENTION_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "value": pa.string()}
)


def replace_personal_data(docs: DataFrame, key: str | bytes) -> DataFrame:
    """Replace PII in ``text`` with surrogates, adding the count ``n_replaced`` and the sorted, distinct ``kinds``.

    Covers names, email and IP addresses, phone, card, bank and identity numbers, and secrets.
    Texts without PII, including null and empty ones, are unchanged. All rows are kept, including
    duplicates. Other columns are not scanned, and existing ``n_replaced`` and ``kinds`` columns are
    overwritten. The result depends only on ``key`` and the corpus. Very long texts are scanned in
    full, and empty input returns no rows.

    Documents with mentions are materialized unmasked in the shared folder, so that folder needs the
    same protection as the input.
    """
    if not key:
        raise ValueError("surrogates need a key")
    key = key.encode() if isinstance(key, str) else key
    detect_udf = make_sliced_udf(docs.sparkSession, _detect_mentions, _MENTIONS_SCHEMA)
    input_docs = docs.drop("n_replaced", "kinds")
    scanned = input_docs.select(
        F.struct("*").alias("doc"), detect_udf(sanitize_text()).alias("mentions")
    )
    # Document ids may be null or duplicated, so generate row ids. These are only stable once materialized.
    with_row_ids = scanned.filter("size(mentions) > 0").withColumn(
        "row", F.monotonically_increasing_id()
    )
    pii_docs = materialize(with_row_ids, "pii")

    entities = pii_docs.selectExpr(
        "row", "inline(array_distinct(arrays_zip(mentions.kind, mentions.value)))"
    )
    overrides = entities.join(
        _get_surrogate_overrides(assign_surrogates(entities, key)), ["kind", "value"]
    )
    row_overrides = overrides.groupBy("row").agg(
        *aliased_columns(settled="collect_list((kind, value, surrogate))")
    )
    replaced = pii_docs.join(row_overrides, "row", "left").withColumn(
        "doc", F.col("doc").withField("text", _rewrite_text_column(key))
    )

    if pii_docs.count() <= MAX_BROADCAST_DIGESTS:
        pii_digests = pii_docs.selectExpr("unhex(sha2(doc.text, 256)) AS digest")
        clean_docs = input_docs.join(
            F.broadcast(pii_digests),
            F.unhex(F.sha2("text", 256)) == pii_digests["digest"],
            "left_anti",
        )
        unchanged = clean_docs.select(
            F.struct("*").alias("doc"),
            F.array().cast(_MENTIONS_SCHEMA).alias("mentions"),
        )
    else:
        # Rescanning the texts is cheaper than shuffling them for the join.
        unchanged = scanned.filter("size(mentions) = 0")
    rows = union_by_name(unchanged, replaced.select("doc", "mentions"))
    kinds_expr = "array_sort(array_distinct(mentions.kind)) AS kinds"
    return rows.selectExpr("doc.*", "size(mentions) AS n_replaced", kinds_expr)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate``, with the ``attempt`` that produced it.

    Each pass generates candidates for the pending entities: one each in the first pass, which resolves
    nearly all of them, then several. A candidate that is neither a real value nor already assigned goes
    to the entity with the earliest attempt, with ties broken by the smallest value. Each entity keeps
    its earliest successful candidate. Candidates get longer with each pass, so few passes are needed.
    """
    ship_package(entities.sparkSession)

    def generate_candidates(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(
            kinds.to_pylist(), values.to_pylist(), attempts.to_pylist(), strict=True
        )
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    pending = distinct_entities = materialize(
        entities.select("kind", "value").distinct(), "entities"
    )
    assigned = distinct_entities.selectExpr(
        "kind", "value", "0 AS attempt", "value AS surrogate"
    ).filter("false")
    n_pending, attempts = distinct_entities.count(), range(1)
    while n_pending:
        # The rows are small but compute-heavy, so Spark's size-based partitioning would create too few tasks.
        with_attempts = force_repartition(pending, "kind", "value").withColumn(
            "attempt", F.explode(F.lit(list(attempts)))
        )
        candidates = with_attempts.withColumn(
            "surrogate",
            F.arrow_udf(generate_candidates, "string")("kind", "value", "attempt"),
        )
        reserved = union_by_name(
            distinct_entities.selectExpr("kind", "value AS surrogate"),
            assigned.select("kind", "surrogate"),
        )
        with_reserved = union_by_name(
            candidates, reserved.selectExpr("*", "'' AS value", "-1 AS attempt")
        )
        first_per_surrogate = with_reserved.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value")).alias("holder")
        )
        accepted = first_per_surrogate.select("kind", "surrogate", "holder.*").filter(
            "attempt >= 0"
        )
        first_per_entity = accepted.groupBy("kind", "value").agg(
            F.min(F.struct("attempt", "surrogate")).alias("choice")
        )
        resolved = materialize(
            first_per_entity.select("kind", "value", "choice.*"), "surrogates"
        )
        pending = pending.join(resolved, ["kind", "value"], "left_anti")
        assigned = union_by_name(assigned, resolved)
        n_pending, attempts = n_pending - resolved.count(), range(
            attempts.stop, attempts.stop + ATTEMPTS_PER_LENGTH
        )
    return assigned


def _get_surrogate_overrides(assigned: DataFrame) -> DataFrame:
    """Return the surrogates a task cannot derive from the key alone: retries and name-based email addresses."""
    retried = assigned.filter("attempt > 0")
    names = assigned.filter(is_in("kind", NAME_KINDS))
    if names.isEmpty():
        return retried
    email_overrides = materialize(
        _derive_email_surrogates(assigned.filter("kind = 'email'"), names), "mailboxes"
    )
    return union_by_name(
        retried.join(email_overrides, ["kind", "value"], "left_anti"), email_overrides
    )


def _derive_email_surrogates(addresses: DataFrame, names: DataFrame) -> DataFrame:
    """Derive surrogates for addresses whose local part contains a name in the corpus, using that name's surrogate.

    The existing surrogate is kept if the new one collides with a real address, or with another address's
    existing or new surrogate.
    """

    def strip_accents(expr: str) -> str:
        return f"translate({expr}, 'áàâäãçéèêëíîïñóôöõúûü', 'aaaaaceeeeiiinoooouuu')"

    def tokenize_local_part(address: str) -> str:
        return (
            rf"regexp_extract_all(substring_index({address}, '@', 1), r'\pL+|\PL+', 0)"
        )

    kind_filters = {"given": "kind != 'surname'", "family": "kind = 'surname'"}
    name_lookup = names.groupBy(*aliased_columns(own=strip_accents("value"))).agg(
        *aliased_columns(
            **{
                name: f"min({strip_accents('surrogate')}) FILTER (WHERE {condition})"
                for name, condition in kind_filters.items()
            }
        )
    )
    tokens = (
        addresses.selectExpr(
            "*",
            f"{tokenize_local_part('value')} AS old",
            f"{tokenize_local_part('surrogate')} AS new",
        )
        .selectExpr("*", "posexplode(new) AS (place, drawn)")
        .selectExpr(
            "kind",
            "value",
            "surrogate",
            "place",
            "drawn",
            f"{strip_accents('get(old, place)')} AS own",
        )
        .join(name_lookup, "own", "left")
        .selectExpr(
            "*", "coalesce(IF(place = 0, given, NULL), family, given, drawn) AS piece"
        )
    )
    local_part = "array_join(sort_array(collect_list((place, piece))).piece, '')"
    candidates = tokens.groupBy("kind", "value", "surrogate").agg(
        *aliased_columns(
            wish=f"concat({local_part}, '@', substring_index(surrogate, '@', -1))"
        )
    )
    by_address = candidates.selectExpr(
        "*", "explode(array(wish, value, surrogate)) AS claimed"
    ).groupBy("kind", "claimed")
    collision_checked = by_address.agg(
        *aliased_columns(
            value="IF(count(*) = 1, min(value) FILTER (WHERE claimed = wish), NULL)"
        )
    )
    return collision_checked.filter("value IS NOT NULL").selectExpr(
        "kind", "value", "claimed AS surrogate"
    )


def _detect_mentions(texts: pa.Array) -> pa.ListArray:
    return pa.array(find_mentions(texts), pa.list_(_MENTION_TYPE))


def _rewrite_text_column(key: bytes) -> Column:
    def rewrite_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            texts = []
            for text, mentions, overrides in zip(*columns, strict=True):
                override_map = {
                    (entry["kind"], entry["value"]): entry["surrogate"]
                    for entry in overrides.as_py() or ()
                }
                texts.append(
                    replace_mentions(
                        text.as_py(),
                        (Mention(**mention) for mention in mentions.as_py()),
                        key,
                        override_map,
                    )
                )
            yield pa.array(texts, pa.string())

    return F.arrow_udf(rewrite_batches, "string")(
        sanitize_text("doc.text"), "mentions", "settled"
    )
