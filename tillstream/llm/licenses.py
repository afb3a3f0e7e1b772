"""Detect each file's license from its own notice, falling back to the nearest license file.

Passages are scored against templates by TF-IDF cosine similarity, implemented as a join on terms.
Only built-in DataFrame functions run on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    make_valid_utf8,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tillstream.llm.batches import hint_shuffle_hash
from tillstream.llm.license_templates import PROPRIETARY, TEMPLATES
from tillstream.operators.joins import salted_lookup_join
from tillstream.plans.lineage import materialize, stores_result

#: License identifier for files covered by a license file that matches no template.
UNRECOGNIZED = "NOASSERTION"
# Template terms are broadcast, so cap their size. The full SPDX list is under half this limit.
MAX_TEMPLATE_CHARACTERS = 16_000_000
# Prevents false positives on short lines, such as the German word "mit".
MIN_SHARED_TERMS = 3
# Upper bound on (1 + ln n) ** 2 / n, the squared term frequency weight per occurrence.
MAX_MASS_PER_WORD = 1.48

TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"
CODE_EXTENSIONS = "c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|scala|sh|ts|xml|ya?ml"
LICENSE_FILE_PATTERN = (
    rf"(?i)^(?!.*\.({CODE_EXTENSIONS})$)((un)?licen[cs]es?|copying)([-_.]|$)"
)
LEADING_COMMENTS_PATTERN = (
    r"(?s)\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|(?:#|//|--|;|%)[^\n]*+))*+"
)
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"

NOTICE_START_PATTERN = r"all\s+rights|licen[cs]ed?|released|distributed|this|permission|redistribution|gnu|cc0|spdx"
# Matches the copyright symbol, years and holder, up to a license notice or the end of the line.
COPYRIGHT_PATTERN = (
    r"(?m)(?:©|\([cC]\)(?=\h*+[0-9])|(?i:copyright):?\h*+(?=[0-9©(\p{Lu}]))"
    rf".*?(?=\b(?i:{NOTICE_START_PATTERN})\b|$)"
)
SPDX_NAME_PATTERN = r"\(*+[A-Za-z0-9]++(?:[-.:][A-Za-z0-9]++)*+\+?\)*+"
SPDX_TAG_PATTERN = (
    r"(?im)^[^\p{L}\p{N}\n]*+SPDX-License-Identifier:\h*+"
    rf"({SPDX_NAME_PATTERN}(?:\h++(?:AND|OR|WITH)\h++{SPDX_NAME_PATTERN})*+)"
)
# Stripped from SPDX tags because the templates identify GNU licenses by version only.
GNU_SUFFIX_PATTERN = r"(?<=GPL-[0-9]\.[0-9])(?:-only|-or-later|\+)"


@stores_result
def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    *,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return ``(doc_id, path, license, similarity, origin, license_path)`` for each file.

    ``files`` must have ``doc_id``, ``path`` (``/``-separated) and ``text``. Each file's header
    comment (the full text for license files), paragraphs and lines are compared with the templates.
    ``origin`` is ``own`` if any passage matches. Longer, closer matches are preferred, with ties
    broken by license name. ``origin`` is ``inherited`` if the license comes from the license file
    at ``license_path``. Otherwise it is ``none`` and the license is null.

    Passages are also compared with copyright years and holders removed. Any license that the file
    grants takes precedence over "All rights reserved". A file's first ``SPDX-License-Identifier``
    line overrides all matches with a similarity of 1, even if that license has no template.

    Null text is treated as having no notice, and files with a null path do not inherit a license.
    Rows with the same ID and path are treated as one file. Other columns are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must be above 0 and at most 1, got {min_similarity}"
        )
    segments = array_remove(split("path", "/"), "")
    is_license_file = try_element_at(segments, lit(-1)).rlike(LICENSE_FILE_PATTERN)
    parsed_files = files.select(
        # Use a struct as a null-safe join key: null fields compare equal inside a struct.
        struct("doc_id", "path").alias("file"),
        F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias("folder"),
        coalesce(is_license_file, lit(False)).alias("is_license_file"),
        make_valid_utf8("text").alias("text"),
    )
    best_matches = materialize(
        _find_best_matches(parsed_files, templates, min_similarity)
    )
    file_index = materialize(
        parsed_files.drop("text").distinct().join(best_matches, "file", "left")
    )
    folder_licenses = _find_nearest_license_files(file_index)
    resolved = salted_lookup_join(file_index, folder_licenses, ["folder"], "left")

    has_own = isnotnull("own") | col("is_license_file")
    match = when(has_own, _direct_license_or_unrecognized()).otherwise(col("inherited"))
    origin = (
        when(has_own, "own").when(isnotnull("inherited"), "inherited").otherwise("none")
    )
    return resolved.select(
        "file.*", match.alias("match"), origin.alias("origin")
    ).select(
        "doc_id",
        "path",
        "match.license",
        "match.similarity",
        "origin",
        "match.license_path",
    )


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _tf_idf() -> Column:
    return (1 + log("count")) * col("idf")


def _build_template_vectors(
    spark: SparkSession,
    template_texts: Sequence[tuple[str, str]],
    min_similarity: float,
) -> DataFrame:
    """Return TF-IDF vectors as ``(template, license, term, idf, share, is_cue)`` rows.

    ``share`` is the term's weight, L2-normalized per template. ``is_cue`` supports prefix
    filtering: it is false for a template's most common terms, as long as together they cannot reach
    ``min_similarity``. A passage with no cue term therefore cannot match and need not be scored.
    """
    if not 0 < sum(len(text) for _, text in template_texts) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    rows = [
        struct(*map(lit, (index, *entry))) for index, entry in enumerate(template_texts)
    ]
    template_df = spark.range(1).select(
        inline(array(*rows)).alias("template", "license", "text")
    )
    terms = template_df.select(
        "template", "license", explode(_tokenize("text")).alias("term")
    )
    term_counts = terms.groupBy(terms.columns).count()
    doc_freq = count("*").over(Window.partitionBy("term"))
    weighted = term_counts.withColumn(
        "idf", 1 + log((1 + len(template_texts)) / (1 + doc_freq))
    )
    window = Window.partitionBy("template")
    normalized = weighted.withColumn(
        "share", _tf_idf() / sqrt(F.sum(_tf_idf() ** 2).over(window))
    )
    prefix_sq_norm = F.sum(col("share") ** 2).over(
        window.orderBy("idf", length("term"), "term")
    )
    return normalized.withColumn(
        "is_cue", F.round(prefix_sq_norm, 9) >= min_similarity**2
    ).drop("count")


def _find_best_matches(
    files: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best match as ``(file, own)`` for files with an SPDX tag or a template match."""
    template_texts = [
        (name, text) for name, variants in templates.items() for text in variants
    ]
    vectors = materialize(
        _build_template_vectors(files.sparkSession, template_texts, min_similarity)
    )
    vocabulary = vectors.groupBy("term", "idf").agg(F.max("is_cue").alias("is_cue"))
    term_counts = _count_candidate_terms(
        files, dict(vocabulary.drop("idf").collect()), min_similarity
    )

    # Treat each out-of-vocabulary (OOV) token as a distinct term with the maximum IDF.
    oov_sq_norm = col("unknown") * (1 + math.log(1 + len(template_texts))) ** 2
    sq_norm = (
        F.sum(_tf_idf() ** 2).over(Window.partitionBy("file", "passage")) + oov_sq_norm
    )
    weighted = term_counts.join(broadcast(vocabulary), "term").withColumn(
        "norm", sqrt(sq_norm)
    )
    scores = (
        weighted.join(broadcast(vectors.drop("idf", "is_cue")), "term")
        .groupBy("file", "passage", "norm", "template", "license")
        .agg(F.sum(_tf_idf() * col("share")).alias("dot"), count("*").alias("shared"))
        .withColumn("similarity", F.round(col("dot") / col("norm"), 6))
    )
    candidates = scores.filter(
        (col("similarity") >= min_similarity) & (col("shared") >= MIN_SHARED_TERMS)
    )
    # Weight by the dot product, which grows with passage length, to favor longer matches.
    match_score = F.round(col("dot") * col("similarity"), 6)
    rank = when(col("license") == PROPRIETARY, 2).otherwise(1).alias("rank")
    matches = candidates.select(
        "file", rank, (-match_score).alias("order"), "license", "similarity"
    )
    best = F.min(struct("rank", "order", "license", "similarity")).dropFields(
        "rank", "order"
    )
    return (
        matches.unionByName(_match_spdx_tags(files))
        .groupBy("file")
        .agg(best.alias("own"))
    )


def _match_spdx_tags(files: DataFrame) -> DataFrame:
    """Extract SPDX tags as top-ranked matches, as cosine could mistake EPL-2.0 for MPL-2.0."""
    tagged_files = files.filter(col("text").rlike("(?i)SPDX-License-Identifier:"))
    cleaned = regexp_replace("text", COPYRIGHT_PATTERN, "\n")
    spdx_id = regexp_replace(
        regexp_extract(cleaned, SPDX_TAG_PATTERN, 1), GNU_SUFFIX_PATTERN, ""
    )
    tags = tagged_files.select(
        "file", explode(array_remove(array(spdx_id), "")).alias("license")
    )
    return tags.withColumns({"rank": lit(0), "order": lit(0.0), "similarity": lit(1.0)})


def _count_candidate_terms(
    files: DataFrame, is_cue: Mapping[str, bool], min_similarity: float
) -> DataFrame:
    """Return ``(file, passage, unknown, term, count)`` for vocabulary terms in candidate passages.

    A passage is a candidate if it contains a cue term and has few enough out-of-vocabulary tokens
    that it could still reach ``min_similarity``.
    """
    leading_comments = regexp_extract("text", LEADING_COMMENTS_PATTERN, 0)
    header = when(col("is_license_file"), col("text")).otherwise(leading_comments)
    parts = concat(
        array(header), split("text", PARAGRAPH_BREAK_PATTERN), split("text", "\n")
    )
    without_copyright = transform(
        parts, lambda part: regexp_replace(part, COPYRIGHT_PATTERN, "")
    )
    has_copyright = col("text").rlike(COPYRIGHT_PATTERN)
    parts = when(has_copyright, concat(parts, without_copyright)).otherwise(parts)
    passages = files.select(
        "file", explode(transform(array_distinct(parts), _tokenize)).alias("terms")
    )
    known_terms = F.filter("terms", lambda term: term.isin(list(is_cue)))
    oov_count = (size("terms") - size("known")).alias("unknown")
    max_sq_norm = MAX_MASS_PER_WORD * size("known")
    has_cue = exists(
        "known", lambda term: term.isin([cue for cue in is_cue if is_cue[cue]])
    )
    # Wrap the known terms in a generator (explode) so Spark does not recompute them in the filter.
    candidates = passages.withColumn("known", explode(array(known_terms))).filter(
        (max_sq_norm >= min_similarity**2 * (max_sq_norm + oov_count)) & has_cue
    )
    passage_id = xxhash64("terms").alias("passage")
    # Repartition by file once so that downstream aggregations need no further shuffle.
    partitioned = (
        candidates.select("file", passage_id, oov_count, "known")
        .repartition("file")
        .distinct()
    )
    terms = partitioned.withColumn("term", explode("known")).drop("known")
    return terms.groupBy(terms.columns).count()


def _direct_license_or_unrecognized() -> Column:
    return struct(
        coalesce("own.license", lit(UNRECOGNIZED)).alias("license"),
        col("own.similarity"),
        col("file.path").alias("license_path"),
    )


def _find_nearest_license_files(file_index: DataFrame) -> DataFrame:
    """Return ``(folder, inherited)`` for folders with a license file in them or in an ancestor.

    The ancestor join runs on distinct folders rather than files. If a folder has several license
    files, the one with the highest template similarity is used.
    """
    neg_similarity = -coalesce("own.similarity", lit(0))
    ranked_match = struct(
        neg_similarity, _direct_license_or_unrecognized().alias("match")
    )
    licensed_folders = (
        file_index.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.min(ranked_match)["match"].alias("match"))
    )
    folders = file_index.select("folder").filter(isnotnull("folder")).distinct()
    depths = sequence(lit(0), size("folder"))
    ancestors = transform(depths, lambda depth: F.slice("folder", 1, depth))
    folder_ancestors = materialize(folders).withColumn("ancestor", explode(ancestors))
    matches = salted_lookup_join(
        folder_ancestors, hint_shuffle_hash(licensed_folders), ["ancestor"]
    )
    return matches.groupBy("folder").agg(
        max_by("match", size("ancestor")).alias("inherited")
    )
