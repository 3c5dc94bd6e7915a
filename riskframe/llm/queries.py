"""Predefined queries over a corpus in a data directory, where each table is stored as `<name>.parquet`.

Every query is a function of `(spark, data_dir)` that applies one operator to a whole table. Where a query
can be expressed in SQL, a constant named after it holds the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size, transform

from riskframe.execution import ensure_min_partitions
from riskframe.llm import quality
from riskframe.llm.decontamination import OVERLAP, find_overlaps
from riskframe.llm.documents import sample_labelled_documents
from riskframe.llm.html_text import extract_main_text
from riskframe.llm.jaccard import find_near_duplicate_groups
from riskframe.llm.language import LANGUAGE, LanguageModel
from riskframe.llm.mixing import MIX, assign_cyclic_weights, plan_mix
from riskframe.llm.pii import PERSONAL_DATA, Detector, find_personal_data
from riskframe.llm.pii_examples import generate_synthetic_examples
from riskframe.llm.repeats import remove_repeats
from riskframe.llm.toxicity import TOXICITY, ToxicityModel
from riskframe.sources.storage import stage
from riskframe.sources.tables import read_parquet

# The default mix: weights assigned to sources round-robin, and the budget as a multiple of the corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(table(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    """Return whether a document is in the 20% test split, which no model is trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity on four-word shingles."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle_words=4, min_percent=85
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes and return each document's removal counts and a hash of the remaining bytes."""
    n_bytes = col("n_bytes")
    return remove_repeats(table(spark, data_dir, "documents"), min_length=100).select(
        "doc_id",
        n_bytes,
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the default mix takes from each document, capped at two epochs."""
    docs = _load_documents(spark, data_dir)
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, max_epochs=2
    )
    return mix_plan.select(
        "doc_id",
        *(f"{MIX}.{name}" for name in ("size", "source_size", "target", "taken")),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training split of the labels."""
    docs = _load_documents(spark, data_dir)
    labels = (
        table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", "toxic")
        .dropna()
    )
    scored = ToxicityModel.fit(
        sample_labelled_documents(docs.select("doc_id", "text"), labels)
    ).score(docs)
    score = col(TOXICITY)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return counts and a hash of the base spans, plus all spans as a string."""
    detections = find_personal_data(
        _load_documents(spark, data_dir),
        Detector.fit(generate_synthetic_examples(spark)),
    )
    base_spans = F.filter(PERSONAL_DATA, lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    return detections.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col(PERSONAL_DATA)).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the quality report for all documents and add pass/fail flags for the base and current policies."""
    failed_rules = col("failed_rules")
    return stage(quality.build_quality_report(_load_documents(spark, data_dir))).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~quality.BASE_POLICY.keeps(failed_rules)).alias("base_failed"),
        quality.CURRENT_POLICY.keeps(failed_rules).alias("kept"),
        failed_rules,
    )


QUALITY_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest([{'start': i, 'run': words[i:i + 7]} FOR i IN range(1, len(words) - 6)], max_depth := 2)
    FROM parts
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        length(regexp_replace(body, '[^\pL\pM]', '', 'g')) AS n_letters,
        length(regexp_replace(body, '\P{Lu}', '', 'g')) AS n_capitals,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        len([i FOR i IN range(1, len(words)) IF words[i] = words[i + 1]]) AS n_stutters,
        coalesce(length(array_to_string(lines, '')), 0) AS line_chars,
        line_chars - coalesce(length(array_to_string(list_distinct(lines), '')), 0) AS dup_line_chars
    FROM parts LEFT JOIN repeated USING (doc_id)
), ledger AS (
    SELECT *, (n_words < 20)::BIGINT + 2 * (100 * n_repeat_words > 30 * n_words)::INT
        + 4 * (100 * n_symbols > 25 * n_words)::INT + 8 * (100 * dup_line_chars > 30 * line_chars)::INT
        + 16 * (100 * n_capitals > 40 * n_letters)::INT + 32 * (100 * n_letters < 50 * word_chars)::INT
        + 64 * (word_chars NOT BETWEEN 2 * n_words AND 20 * n_words)::INT
        + 128 * (100 * n_stutters > 40 * n_words)::INT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    (failed_rules & 3) != 0 AS base_failed, failed_rules = 0 AS kept, failed_rules
FROM ledger
"""


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule of each quality policy version, count the documents it rejects and those that would pass without it."""
    return quality.compute_ablations(
        quality.build_quality_report(_load_documents(spark, data_dir))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    docs = _load_documents(spark, data_dir)
    predictions = LanguageModel.fit(docs.filter(~_is_held_out())).identify(docs)
    language = col(LANGUAGE)
    return predictions.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        language["name"].alias("lang_pred"),
        language["score"].alias("score"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(
        ensure_min_partitions(table(spark, data_dir, "pages"), "page_id")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    overlaps = find_overlaps(
        _load_documents(spark, data_dir),
        table(spark, data_dir, "benchmark"),
        window_words=13,
    )
    item_ids = col(OVERLAP)["item_ids"]
    return overlaps.select(
        "doc_id",
        f"{OVERLAP}.n_words",
        f"{OVERLAP}.n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        f"{OVERLAP}.contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, item_id, width, unnest(
        [{'start': i, 'run': array_to_string(words[i:i + width - 1], ' ')} FOR i IN range(1, len(words) - width + 2)],
        max_depth := 2
    )
    FROM worded JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 13)
), hits AS (
    SELECT found.doc_id, wanted.item_id, unnest(range(found.start, found.start + found.width)) AS place
    FROM runs found JOIN runs wanted USING (run) WHERE found.doc_id IS NOT NULL AND wanted.doc_id IS NULL
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
"""
