"""Scan documents against signature rules using only built-in Spark functions.

Each text is tokenized once. A keyword prefilter selects the few candidate rules, and the scan emits
only compact match rows. A single shuffle by document then covers computing match offsets,
suppressing overlaps and aggregating the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.corpus import select_texts
from shoptrail.llm.licenses.rules import CONFIDENCE, RULES, Rule

# Any ASCII character except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_COLUMNS = ("doc_id", "digest", "n_words")


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return (doc_id, n_words, detections, labels, score) per document in `docs` (doc_id, text).

    `detections` lists all matches by position, each with zero-based `start` and `end` word offsets,
    the `rule` index, its `label` and `priority`, and a `suppressed` flag. A match is suppressed if
    a higher-priority match overlaps it or an equal-priority match contains it; ties go to the
    earlier rule. `labels` holds the sorted, distinct labels of the unsuppressed matches, and
    `score` is the confidence of the highest priority among them, or 0 if there are none.

    Null and empty texts have no words, and long texts are not truncated. Rows are deduplicated on
    (doc_id, text); a null doc_id is preserved.
    """
    spans = _placed(_match_rules(_with_words(select_texts(docs), rules), rules))
    priorities = F.lit([rule.priority for rule in rules])
    flagged_spans = _with_suppression(
        spans.withColumn("priority", F.get(priorities, "rule"))
    )

    label = F.get(F.lit([rule.label for rule in rules]), "rule").alias("label")
    detection = F.struct("start", "end", "rule", label, "priority", "suppressed")
    detections = F.array_sort(
        F.collect_list(F.when(F.col("rule").isNotNull(), detection))
    )
    unsuppressed = F.filter(
        "detections", lambda match: ~match.suppressed & match.label.isNotNull()
    )
    confidence = F.create_map(
        *(F.lit(item) for pair in CONFIDENCE.items() for item in pair)
    )
    return (
        flagged_spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(detections.alias("detections"))
        .select(
            "doc_id",
            "n_words",
            "detections",
            F.array_sort(F.array_distinct(unsuppressed["label"])).alias("labels"),
            F.coalesce(
                confidence[F.array_max(unsuppressed["priority"])], F.lit(0.0)
            ).alias("score"),
        )
    )


def _with_words(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Normalize each text into space-prefixed `words` and extract the rule `keywords` in it."""
    keywords = F.lit(sorted({rule.keyword for rule in rules}))
    tokens = F.array_remove(F.split(F.lower("text"), _SEPARATORS), "")
    return texts.select(
        "doc_id", F.xxhash64("text").alias("digest"), tokens.alias("split")
    ).select(
        "doc_id",
        "digest",
        F.size("split").cast("long").alias("n_words"),
        F.concat_ws(" ", F.lit(""), "split").alias("words"),
        F.array_intersect("split", keywords).alias("keywords"),
    )


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return a row per candidate rule, with its match `sizes` and preceding `gaps` in words.

    A document with no candidate rules yields one row with a null rule.
    """
    rule_ids_by_keyword: dict[str, list[int]] = {}
    for rule_id, rule in enumerate(rules):
        rule_ids_by_keyword.setdefault(rule.keyword, []).append(rule_id)
    rule_map = F.create_map(
        *(F.lit(item) for pair in rule_ids_by_keyword.items() for item in pair)
    )
    candidate_rules = F.flatten(
        F.transform("keywords", lambda keyword: rule_map[keyword])
    )
    pattern = F.get(F.lit([f" (?:{rule.pattern})(?![^ ])" for rule in rules]), "rule")

    def count_words(words: Column) -> Column:
        return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" ")))

    return docs.withColumn("rule", F.explode_outer(candidate_rules)).select(
        *_DOCUMENT_COLUMNS,
        "rule",
        F.transform(F.regexp_extract_all("words", pattern, 0), count_words).alias(
            "sizes"
        ),
        F.transform(F.split("words", pattern), count_words).alias("gaps"),
    )


def _placed(matches: DataFrame) -> DataFrame:
    """Explode matches into (document, rule, start, end); rows with no match get a null rule."""
    gap_size_pairs = F.slice(F.arrays_zip("gaps", "sizes"), 1, F.array_size("sizes"))
    cumulative_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "rule").orderBy("number")
    end = F.sum(F.col("step.gaps") + F.col("step.sizes")).over(cumulative_window)
    return (
        matches.select(
            *_DOCUMENT_COLUMNS,
            "rule",
            F.posexplode_outer(gap_size_pairs).alias("number", "step"),
        )
        .withColumn("rule", F.when(F.col("number").isNotNull(), F.col("rule")))
        .repartition(*_DOCUMENT_COLUMNS)
        .distinct()
        .select(
            *_DOCUMENT_COLUMNS,
            "rule",
            (end - F.col("step.sizes")).alias("start"),
            end.alias("end"),
        )
    )


def _with_suppression(matches: DataFrame) -> DataFrame:
    """Add the `suppressed` flag using one forward and one backward window pass per document."""
    sort_keys = [F.col("start"), -F.col("end"), F.col("rule")]
    window = Window.partitionBy(*_DOCUMENT_COLUMNS)
    preceding = window.orderBy(*sort_keys).rowsBetween(Window.unboundedPreceding, -1)
    following = window.orderBy(*map(F.desc, sort_keys)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    priority = F.col("priority")
    start = F.col("start")
    end = F.col("end")

    conditions = []
    for level in CONFIDENCE:
        is_contained = F.max(F.when(priority == level, end)).over(preceding) >= end
        overlaps_earlier = F.max(F.when(priority > level, end)).over(preceding) > start
        overlaps_later = F.min(F.when(priority > level, start)).over(following) < end
        conditions.append(
            F.when(priority == level, is_contained | overlaps_earlier | overlaps_later)
        )
    return matches.withColumn("suppressed", F.coalesce(*conditions, F.lit(False)))
