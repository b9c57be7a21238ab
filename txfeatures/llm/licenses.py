"""Detect the licence of every file in a directory tree using only DataFrame functions.

Headers and licence files are matched to templates by the cosine similarity of sparse TF-IDF
vectors of word unigrams and bigrams. A file with no declaration inherits from the licence file in
its nearest ancestor folder.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.llm.corpus import doc_id, null_safe_join, sanitized_text
from txfeatures.llm.license_templates import PROPRIETARY, build_standard_templates
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.skew import lookup_stored
from txfeatures.workspace import Scratch, materialize

UNRECOGNISED = "NOASSERTION"

# Names of licence files, such as LICENSE, COPYING.txt or LICENSE-MIT.
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][a-z0-9-]+)?(\.(txt|md|rst|lesser))?$"
)

# Keyword stems that mark a block of text as a legal notice.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
)
_LICENSE_KEYWORDS += ("released under",)

# A line break ends a block unless the next line is a comment containing words.
_BLOCK_END_PATTERN = r"\n(?![ \t]*(?:#|//|\*|--|;|%)[^\n\p{L}]*\p{L})"
_PARAGRAPH_END_PATTERN = r"\n[ \t\r]*\n"
_WORD_PATTERN = r"\p{L}[\p{L}0-9]*|[0-9]+(?:\.[0-9]+)?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.5
) -> DataFrame:
    """Detect the ``license`` and its provenance for each row of ``doc_id``, ``path`` and ``text``.

    ``origin`` is ``header``, ``license_file`` or ``inherited``; ``declared_in`` is the path that
    declares the licence and ``similarity`` is the cosine similarity of the match. All four are null
    if no licence applies. A header is any line or comment paragraph containing a licence keyword,
    anywhere in the text. A licence file that matches none of ``templates`` (``license``, ``text``)
    gets ``NOASSERTION``, as do the files that inherit from it. Any licence takes precedence over a
    bare "all rights reserved" notice; matches are then ranked by highest similarity, then by name.
    A null text declares no licence, a null path inherits none, and duplicate rows get identical
    results.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    """
    spark = files.sparkSession
    path = F.col("path").cast("string")
    files = files.select(doc_id(), path.alias("path"), sanitized_text()).withColumn(
        "is_license_file", F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    )
    with Scratch(spark, "licenses") as scratch:
        file_notices = scratch.store(_extract_notices(files))
        weights = _compute_template_weights(
            build_standard_templates(spark) if templates is None else templates
        )
        notices = file_notices.select(F.explode("notices").alias("text")).distinct()
        best_matches = _find_best_templates(notices, scratch.store(weights))
        best_matches = scratch.store(
            best_matches.filter(-F.col("match.distance") >= min_similarity)
        )

        file_key = F.struct("doc_id", "path").alias("file")
        declared = file_notices.select(file_key, F.explode("notices").alias("text"))
        declared = declared.select("file", F.xxhash64("text").alias("notice"))
        declared = lookup_stored(declared, best_matches, ["notice"], "inner")
        declared = declared.groupBy("file").agg(F.min("match").alias("match"))

        file_matches = file_notices.select(
            file_key, "is_license_file", _folder().alias("folder")
        )
        fallback_match = F.when(
            F.col("is_license_file"), _match_struct(F.lit(UNRECOGNISED), F.lit(None))
        )
        direct_match = F.coalesce("match", fallback_match).withField(
            "declared_in", F.col("file.path")
        )
        file_matches = scratch.store(
            null_safe_join(file_matches, declared, "file", "left").withColumn(
                "match", direct_match
            )
        )
        file_matches = lookup_stored(
            file_matches,
            scratch.store(_resolve_inherited_licenses(file_matches, scratch)),
            ["folder"],
        )

        effective_match = F.coalesce("match", "inherited")
        origin = (
            F.when(F.col("is_license_file"), "license_file")
            .when(F.col("match").isNotNull(), "header")
            .when(F.col("inherited").isNotNull(), "inherited")
        )
        result = file_matches.select(
            "file.*",
            effective_match["license"].alias("license"),
            origin.alias("origin"),
            effective_match["declared_in"].alias("declared_in"),
            (-effective_match["distance"]).alias("similarity"),
        )
        return materialize(result, "licenses")


def _match_struct(license_id: Column, similarity: Column) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    rank = F.array_position(F.lit([PROPRIETARY, UNRECOGNISED]), license_id)
    distance = -similarity.cast("double")
    return F.struct(
        rank.alias("rank"), distance.alias("distance"), license_id.alias("license")
    )


def _extract_notices(files: DataFrame) -> DataFrame:
    """Replace ``text`` with an array of lowercase ``notices``.

    These are the file's headers and, for a licence file, its full text and any paragraphs that
    contain a licence keyword.
    """

    def has_license_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in _LICENSE_KEYWORDS))

    text = F.col("text")
    sections = F.array_append(
        F.filter(F.split(text, _PARAGRAPH_END_PATTERN), has_license_keyword), text
    )
    headers = F.when(
        has_license_keyword(text),
        F.filter(F.split(text, _BLOCK_END_PATTERN), has_license_keyword),
    )
    candidates = F.array(F.when(F.col("is_license_file"), sections), headers)
    notices = F.array_distinct(F.flatten(F.array_compact(candidates)))
    return (
        files.withColumn("text", F.lower("text"))
        .withColumn("notices", notices)
        .drop("text")
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return each text's sparse vector as one row per ``term`` with its log-scaled ``tf``."""
    normalized = F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens"))
    tokenized = texts.select(
        *keys, F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0).alias("words")
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    terms = tokenized.select(
        *keys, F.explode(F.array_compact(F.concat("words", bigrams))).alias("term")
    )
    grouped = terms.groupBy(*keys, F.xxhash64("term").alias("term"))
    return grouped.agg((1 + F.log(F.count("*"))).alias("tf"))


def _compute_template_weights(templates: DataFrame) -> DataFrame:
    """Return per ``term`` its ``idf`` across licences and ``postings`` of L2-normalised weights."""
    valid_templates = templates.select("license", sanitized_text()).dropna().distinct()
    num_licenses = valid_templates.select("license").distinct().count()
    valid_templates = valid_templates.withColumn(
        "template", F.xxhash64("license", "text")
    )
    terms = _compute_term_frequencies(valid_templates, "license", "template")
    doc_freq = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    terms = terms.withColumn("idf", 1 + F.log((1 + num_licenses) / (1 + doc_freq)))
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    postings = F.collect_list(F.struct("license", "template", "weight")).alias(
        "postings"
    )
    return (
        terms.withColumn("weight", weight / norm).groupBy("term", "idf").agg(postings)
    )


def _find_best_templates(notices: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``match`` with the highest cosine similarity for each ``notice`` hash."""
    max_idf = weights.agg(F.max("idf")).first()[0]
    terms = _compute_term_frequencies(
        notices.withColumn("notice", F.xxhash64("text")), "notice"
    )
    terms = terms.join(broadcast_if_small(weights), "term", "left")
    weight = F.col("tf") * F.coalesce("idf", F.lit(max_idf).cast("double"))
    norms = terms.groupBy("notice").agg(F.sqrt(F.sum(weight * weight)).alias("norm"))
    weight_pairs = terms.select("notice", weight.alias("own"), F.inline("postings"))
    dot_products = weight_pairs.groupBy("notice", "license", "template").agg(
        F.sum(F.col("own") * F.col("weight")).alias("dot")
    )
    similarity = F.round(F.col("dot") / F.col("norm"), 9)
    best_match = F.min_by(
        _match_struct(F.col("license"), similarity), F.struct(-similarity, "license")
    )
    return (
        dot_products.join(norms, "notice")
        .groupBy("notice")
        .agg(best_match.alias("match"))
    )


def _folder() -> Column:
    """Return the folder of ``path`` with a trailing slash, or an empty string for the root."""
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/\.?(?=/)", "")
    return F.regexp_extract(normalized_path, r"(?s)^/(.*/)?", 1)


def _resolve_inherited_licenses(file_matches: DataFrame, scratch: Scratch) -> DataFrame:
    """Return per ``folder`` the ``inherited`` match of the nearest licence file at or above it."""
    folder_licenses = file_matches.filter("is_license_file").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses = scratch.store(folder_licenses.agg(F.min("match").alias("match")))

    def get_ancestor(depth: Column) -> Column:
        segments = F.slice(F.split("folder", "/"), 1, depth)
        return F.array_join(F.array_append(segments, ""), "/")

    depths = F.sequence(F.lit(0), F.regexp_count("folder", F.lit("/")))
    folders = file_matches.select("folder").distinct()
    ancestors = folders.select(
        "folder", F.explode(F.transform(depths, get_ancestor)).alias("ancestor")
    )
    ancestor_matches = lookup_stored(ancestors, folder_licenses, ["ancestor"], "inner")
    return ancestor_matches.groupBy("folder").agg(
        F.max_by("match", F.length("ancestor")).alias("inherited")
    )
