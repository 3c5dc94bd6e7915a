"""PII detection and redaction using regex candidate spans and a gradient-boosted tree classifier.

Well-formed email and IPv4 addresses, card numbers and international phone numbers are *base* spans and
are always accepted. Other candidates are scored on format and context features and accepted if they meet
the calibrated threshold for their kind. The fitted trees are compiled to a Spark SQL expression, so a
corpus is scanned in one pass with no shuffle or Python UDF.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    crc32,
    decode,
    desc,
    encode,
    exists,
    exp,
    explode_outer,
    from_json,
    get,
    greatest,
    lead,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from riskframe.columns import require_columns
from riskframe.llm.expressions import let, merge_spans, null_to_empty, prefix_scan
from riskframe.llm.pii_candidates import FEATURES, KINDS, find_candidates, features
from riskframe.models.trees import TreeEnsemble
from riskframe.sources import storage

PERSONAL_DATA = "personal_data"

_NODE_TYPES = {
    "feature": "int",
    "threshold": "double",
    "left": "int",
    "right": "int",
    "output": "double",
}
_NODES_SCHEMA = f"array<struct<{', '.join(map(': '.join, _NODE_TYPES.items()))}>>"
_TREE_DEPTH = 6
# One in this many examples is held out from training for threshold calibration.
_CALIBRATION_STEP = 4


@dataclass(frozen=True)
class Detector:
    """Gradient-boosted trees flattened into `nodes` (leaves point to themselves), with a score threshold per kind."""

    roots: list[int]
    nodes: list[dict]
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        min_precision: float = 0.98,
        tree_count: int = 8,
        max_examples: int = 50_000,
        seed: int = 42,
    ) -> "Detector":
        """Fit on a seeded sample of at most `max_examples` texts labelled with `spans` of (kind, start, end).

        A candidate is positive if it overlaps a labelled span of the same kind. Each kind's threshold is
        the lowest held-out score of at least 0.5 that meets `min_precision`, minus half the gap to the
        next lower score. A kind that never meets `min_precision` yields only base spans.
        """
        require_columns(examples, ["text", "spans"], "The examples")
        sample_df = (
            examples.dropna(subset="text")
            .orderBy(xxhash64("text", lit(seed)), "text")
            .limit(max_examples)
        )
        candidate = col("proposal")

        def matches_candidate(span: Column) -> Column:
            overlaps = (span["start"] < candidate["end"]) & (
                candidate["start"] < span["end"]
            )
            return overlaps & (span["kind"] == candidate["kind"])

        candidates_df = sample_df.withColumn(
            "proposal", explode_outer(find_candidates(col("text")))
        )
        labelled_df = storage.checkpoint(
            candidates_df.filter(~candidate["is_base"]).select(
                candidate["kind"].alias("kind"),
                features(candidate).alias("values"),
                coalesce(
                    exists("spans", matches_candidate).cast("double"), lit(0.0)
                ).alias("label"),
                (crc32("text") % _CALIBRATION_STEP == 0).alias("held_out"),
            )
        )
        train_df = labelled_df.filter("NOT held_out").withColumn(
            "features", array_to_vector(col("values"))
        )
        if train_df.isEmpty():
            raise ValueError("The examples give no proposals to learn from")
        model = GBTClassifier(
            maxIter=tree_count, maxDepth=_TREE_DEPTH, stepSize=0.5, seed=seed
        ).fit(train_df)
        arrays = TreeEnsemble.from_mllib(
            examples.sparkSession, model, list(FEATURES)
        ).as_arrays(range(tree_count))
        right, left = arrays["children"].T
        columns = arrays | {
            "right": right,
            "left": left,
            "threshold": np.nan_to_num(arrays["threshold"]),
        }
        nodes = [
            dict(zip(_NODE_TYPES, node))
            for node in zip(*(columns[name].tolist() for name in _NODE_TYPES))
        ]
        detector = cls(arrays["roots"].tolist(), nodes, {})
        scored_df = labelled_df.filter("held_out").select(
            "kind", "label", detector.score(col("values")).alias("score")
        )
        return cls(
            detector.roots, nodes, _calibrate_thresholds(scored_df, min_precision)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the detector to a single JSON file."""
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        """Load a detector written by `save`."""
        return cls(**storage.read_json(spark, path))

    def score(self, feature_values: Column) -> Column:
        """Return the probability that a candidate with these feature values is PII."""
        nodes = from_json(lit(json.dumps(self.nodes)), _NODES_SCHEMA)

        def compute_log_odds(x: Column) -> Column:
            def select_child(node: Column, depth: Column) -> Column:
                return nodes[
                    when(
                        x[node["feature"]] <= node["threshold"], node["left"]
                    ).otherwise(node["right"])
                ]

            def add_tree_output(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + aggregate(
                        lit(list(range(_TREE_DEPTH))), nodes[root], select_child
                    )["output"]
                )

            return aggregate(lit(self.roots), lit(0.0), add_tree_output)

        return 1 / (1 + exp(-let(feature_values, compute_log_odds)))

    def spans(self, text: Column) -> Column:
        """Return PII spans as (`start`, `end`, `kind`, `is_base`), sorted by start and then in `KINDS` order.

        Offsets are in code points and `end` is exclusive. Base spans of different kinds may overlap; a
        non-base span is dropped if it is contained in another span. Null text has no spans.
        """
        thresholds = from_json(
            lit(json.dumps(dict(self.thresholds))), "map<string, double>"
        )

        def is_accepted(c: Column) -> Column:
            return c["is_base"] | (
                self.score(features(c)) >= try_element_at(thresholds, c["kind"])
            )

        def drop_contained_spans(ordered: Column) -> Column:
            def filter_by_max_end(max_ends: Column) -> Column:
                return F.filter(
                    ordered,
                    lambda s, i: s["is_base"]
                    | (i == 0)
                    | (s["end"] > get(max_ends, i - 1)),
                )

            return let(prefix_scan(ordered["end"], greatest), filter_by_max_end)

        def rank_kind(span: Column) -> Column:
            return array_position(lit(list(KINDS)), span["kind"])

        accepted = transform(
            F.filter(find_candidates(null_to_empty(text)), is_accepted),
            lambda c: struct(
                *(c[name].alias(name) for name in ("start", "end", "kind", "is_base"))
            ),
        )
        sorted_spans = _sort_array_by(
            accepted,
            lambda span: (
                span["start"],
                -span["end"],
                ~span["is_base"],
                rank_kind(span),
            ),
        )
        return _sort_array_by(
            let(sorted_spans, drop_contained_spans),
            lambda span: (span["start"], rank_kind(span)),
        )


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add a `personal_data` column with the `Detector.spans` found in each row's full text.

    Rows are processed independently and other columns are ignored. Empty input returns an empty result.
    """
    require_columns(docs, ["text"], "The document table")
    # Use explode_outer to evaluate the expression once; Spark would inline a projection into every filter on it.
    return docs.withColumn(
        PERSONAL_DATA, explode_outer(array(detector.spans(col("text"))))
    )


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace each of the `Detector.spans` with a placeholder such as `[EMAIL]`, leaving the rest unchanged.

    Overlapping or adjacent spans share the first span's placeholder. Null text stays null and no rows are dropped.
    """
    require_columns(docs, ["text"], "The document table")
    text = col("text")

    def replace_spans(spans: Column) -> Column:
        # UTF-32 is fixed-width, so a code point can be located without scanning from the start of the text.
        def join_segments(utf32_bytes: Column) -> Column:
            def build_segment(start: Column, i: Column) -> Column:
                span = get(spans, i)
                segment = substring(
                    utf32_bytes,
                    4 * start + 1,
                    coalesce(4 * (span["start"] - start), length(utf32_bytes)),
                )
                decoded = decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")
                return concat_ws(
                    "", decoded, concat(lit("["), upper(span["kind"]), lit("]"))
                )

            return concat_ws(
                "", transform(array_prepend(spans["end"], 0), build_segment)
            )

        return when(
            size(spans) > 0, let(encode(text, "UTF-32"), join_segments)
        ).otherwise(text)

    redacted = let(merge_spans(detector.spans(text)), replace_spans)
    return docs.withColumn("text", explode_outer(array(redacted)))


def _sort_array_by(items: Column, key) -> Column:
    return sort_array(
        transform(items, lambda item: struct(*key(item), item.alias("item")))
    )["item"]


def _calibrate_thresholds(
    scored_df: DataFrame, min_precision: float
) -> dict[str, float]:
    """Compute each kind's threshold from the `score` and `label` columns of the size-limited held-out sample."""
    counts_df = scored_df.groupBy("kind", "score").agg(
        F.sum("label").alias("right"), count("*").alias("proposed")
    )
    window = Window.partitionBy("kind").orderBy(desc("score"))
    precision = F.sum("right").over(window) / F.sum("proposed").over(window)
    next_lower_score = greatest(lead("score").over(window), lit(0.5))
    thresholds_df = counts_df.withColumns(
        {"precision": precision, "cut": (col("score") + next_lower_score) / 2}
    )
    valid_df = thresholds_df.filter(
        (col("precision") >= min_precision) & (col("score") >= 0.5) & (col("right") > 0)
    )
    return dict(valid_df.groupBy("kind").agg(F.min("cut")).collect())
