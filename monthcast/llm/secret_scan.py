"""Detect credentials in text and classify them by ownership, using only built-in DataFrame functions.

Regex patterns find candidates. A value that appears in the repositories of many owners is an example copied from
documentation; a high-entropy value confined to its owner is probably live. Values are hashed at extraction, so no
plaintext secret reaches a shuffle or a materialized table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    inline,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    replace,
    rlike,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from monthcast.llm.frames import skew_safe_join, replace_spans, unpack_struct
from monthcast.storage import materialize, scratch_tables


@dataclass(frozen=True)
class Detector:
    """A regex detector with leftmost, non-overlapping matches. ``group`` captures the value and must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Matches any long run of key characters. The pattern is broad, so only matches classified as live are reported.
OPAQUE_DETECTOR = Detector("opaque", r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}")

SECRET_KINDS = [detector.kind for detector in (*BASE_DETECTORS, OPAQUE_DETECTOR)]

# Words and character sequences commonly used as placeholders for real values.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{4}|12345678|abcdefgh"
)


@dataclass(frozen=True)
class SecretThresholds:
    """Thresholds for classifying a secret as example, live or weak.

    A value with at least ``example_owners`` owners and ``example_repositories`` repositories is an example. Any other
    value is live if it has at least ``min_entropy`` bits per character and is not a placeholder, and weak otherwise.
    """

    example_owners: int = 3
    example_repositories: int = 5
    min_entropy: float = 3.0


def character_entropy(value: Column) -> Column:
    """Return the Shannon entropy of a string, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return each match's value, length and end offset relative to the previous match's end, in code points."""
    pattern = lit(detector.pattern)
    segments = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def build_match(segment: Column, index: Column) -> Column:
        return struct(
            lit(detector.kind).alias("kind"),
            index.alias("number"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole"]).alias("match_length"),
            segment["value"].alias("value"),
            (length(segment["value"]) >= detector.min_length).alias("long_enough"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()), build_match
    )
    return when(rlike(text, pattern), matches).otherwise(array())


def _find_candidates(documents: DataFrame, thresholds: SecretThresholds) -> DataFrame:
    """Return one row per candidate secret, with its offsets and the hash of its value."""
    text, value, start, end = map(col, ["text", "value", "start", "end"])
    doc_keys = ["doc_id", "repository", "owner", "text_hash"]
    is_base = col("kind") != OPAQUE_DETECTOR.kind
    # Names and slugs rarely mix digits, uppercase and lowercase as much as keys do.
    is_mixed = (
        value.rlike("[a-z]")
        & value.rlike("[A-Z]")
        & (regexp_count(value, lit("[0-9][A-Za-z]")) >= 2)
    )
    looks_random = (
        (is_base | is_mixed)
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & (character_entropy(value) >= thresholds.min_entropy)
    )

    matches = concat(
        *(
            _find_matches(text, detector)
            for detector in (*BASE_DETECTORS, OPAQUE_DETECTOR)
        )
    )
    derived_columns = {
        "length": length(value),
        "secret_hash": sha2(value, 256),
        "looks_random": looks_random,
    }
    candidates = (
        documents.select(*doc_keys, inline(matches))
        .withColumns(derived_columns)
        .drop("value")
        .distinct()
    )

    doc_window = Window.partitionBy(*doc_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kind_window = Window.partitionBy(*doc_keys, "kind").orderBy("number")
    overlaps_prev_base = (
        F.max(when(is_base, end)).over(doc_window.orderBy(start, "kind")) > start
    )
    overlaps_next_base = (
        F.min(when(is_base, start)).over(doc_window.orderBy(start.desc(), desc("kind")))
        < end
    )
    return (
        candidates.repartition(*doc_keys)
        .withColumn("end", F.sum("advance").over(kind_window))
        .withColumns(
            {"start": end - col("length"), "match_start": end - col("match_length")}
        )
        .filter("long_enough")
        .withColumn(
            "overlaps_base",
            coalesce(overlaps_prev_base | overlaps_next_base, lit(False)),
        )
        .filter(is_base | (col("looks_random") & ~col("overlaps_base")))
        .select(
            *doc_keys,
            "kind",
            "start",
            "end",
            "match_start",
            "secret_hash",
            "looks_random",
        )
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per secret. Each step is partially aggregated before its shuffle."""
    repositories = candidates.select("secret_hash", "owner", "repository").distinct()
    owners = repositories.groupBy("secret_hash", "owner").count()
    return owners.groupBy("secret_hash").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )


def find_secrets(
    documents: DataFrame,
    thresholds: SecretThresholds = SecretThresholds(),
    repository_column: str = "repository",
    owner_column: str = "owner",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per detected secret, materialized to a new table on shared storage.

    Each row has ``doc_id``, ``repository``, ``owner`` and ``text_hash``; the detector ``kind``; the value's
    ``start:end`` and the ``match_start`` (for an assignment, the start of its keyword) as code point offsets;
    the value's ``secret_hash`` and corpus-wide ``n_repositories`` and ``n_owners``; and the ``verdict``:
    ``live``, ``example`` or ``weak``. Base detector matches are always reported, even if different kinds overlap.
    ``opaque`` matches are reported only if they are live and do not overlap a base detector's value.

    Texts are scanned in full; null or empty texts yield no secrets. A null id, repository or owner is treated as a
    regular value. Duplicate rows count once, other columns are ignored, and empty input produces empty output.
    """
    input_df = documents.select(
        col(id_column).alias("doc_id"),
        col(text_column).alias("text"),
        col(repository_column).alias("repository"),
        col(owner_column).alias("owner"),
        xxhash64(text_column).alias("text_hash"),
    )
    is_example = (col("n_owners") >= thresholds.example_owners) & (
        col("n_repositories") >= thresholds.example_repositories
    )
    verdict = (
        when(is_example, "example").when(col("looks_random"), "live").otherwise("weak")
    )
    with scratch_tables(documents.sparkSession, "secret-candidates") as store:
        candidates = store(_find_candidates(input_df, thresholds))
        with_counts = skew_safe_join(
            candidates,
            store(_count_repositories_and_owners(candidates)),
            ["secret_hash"],
            struct("doc_id", "text_hash"),
        )
        findings = with_counts.withColumn("verdict", verdict).filter(
            f"kind != '{OPAQUE_DETECTOR.kind}' OR verdict = 'live'"
        )
        return materialize(findings.drop("looks_random"), "secrets")


def redact_secrets(
    documents: DataFrame,
    secrets: DataFrame,
    mask: str = "<SECRET>",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the given ``find_secrets`` results with ``mask``. Overlapping spans are merged and masked once."""
    secret_doc_key = struct("doc_id", "text_hash").alias("holder")
    span_window = Window.partitionBy("holder").orderBy("start", "end")
    starts_new_span = col("start") >= F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        secrets.select(secret_doc_key, "start", "end")
        .distinct()
        .withColumn("opens_run", starts_new_span)
        .withColumn("run", count_if("opens_run").over(span_window))
        .groupBy("holder", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("holder")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    doc_key = struct(
        col(id_column).alias("doc_id"), xxhash64(text_column).alias("text_hash")
    )
    joined = documents.select(
        doc_key.alias("holder"), struct("*").alias("document")
    ).join(merged_spans, "holder", "left")
    masked_text = replace_spans(
        col("document").getField(text_column), col("spans"), mask
    )
    return unpack_struct(
        joined.select(
            col("document").withField(text_column, masked_text).alias("document")
        ),
        "document",
        {},
    )
