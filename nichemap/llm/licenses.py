"""Detect the licence of every file in a set of repositories, using only DataFrame functions.

Licence notices, whole comments and whole licence files are matched to templates by the cosine
similarity of sparse TF-IDF vectors. A file without its own notice inherits from the licence file in
the nearest ancestor folder. Each distinct notice is scored once and each folder is resolved once,
however many files share them.

Licence files and header comments are always scored. Any other passage is scored only if it contains
a keyword, one of the longest terms of a template, so new templates extend the search automatically.
"""

import re
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    first,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    log,
    log1p,
    lower,
    max_by,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from nichemap.functions.evaluation import evaluate_once
from nichemap.llm.corpus import or_empty, store
from nichemap.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNRECOGNISED,
    standard_templates,
)
from nichemap.operators.joins import broadcast_if_small
from nichemap.operators.ranking import top_rows
from nichemap.session import compute_num_partitions

MIN_COSINE = 0.5
MAX_KEYWORDS = 10_000

# Licence file names. Any suffix other than a document type, version or licence indicates code.
_LICENSE_FILE_PATTERN = (
    r"^(?i:(un)?licen[cs]e|copying)([-_][\w-]*)?(\.([0-9][\w-]*|[A-Z]{3}[A-Z0-9-]*))*"
    r"(?i:\.(txt|md|rst|lesser))?$"
)
_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_ID_PATTERN = r"\(*+\w(?:[\w+]|[.-](?=\w))*+\)*+"
_SPDX_LINE_PATTERN = rf"{_SPDX_TAG}[ \t]*+({_SPDX_ID_PATTERN}(?: ++(?i:AND|OR|WITH) ++{_SPDX_ID_PATTERN})*+)"

# Maximum number of keywords used to search for a template that has no name.
_KEYWORDS_PER_TEMPLATE = 3
# Each word of a passage joins to many templates, so keep the input per task small.
_PASSAGE_BYTES_PER_TASK = 256 << 10

_TERM_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+)?"
_SENTENCE_END_PATTERN = r"\n| (?<=[a-z]{2}\. )"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
# Consecutive line comments, or a whole block comment or docstring.
_COMMENT_STYLE_PATTERNS = [
    r"(?:^[ \t]*+(?://|--|[#;%!])[^\n]*+\n?)++",
    r"^[ \t]*+/\*.*?(?:\*/|\z)",
    r"(?<=\s)/\*\s.*?(?:\*/|\z)",
    r"<!--.*?(?:-->|\z)",
    r"^[ \t]*+(?:\(\*.*?(?:\*\)|\z)|\{-.*?(?:-\}|\z))",
    r"(\"{3}|'{3}).*?(?:\1|\z)",
]
_COMMENT_PATTERN = "(?ms)" + "|".join(_COMMENT_STYLE_PATTERNS)
_HEADER_PATTERN = rf"\A(?:(?:\s*\n)?(?:{_COMMENT_PATTERN}))++"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the licence of each file, given ``doc_id``, ``repository``, ``path`` and ``text``.

    Returns the first three columns plus ``license``, ``cosine``, ``declared_in`` (the path of the
    declaring file) and ``origin``: ``notice``, ``license_file``, ``inherited`` or ``none`` (the
    other added columns are then null). ``templates`` has ``license`` and ``text`` columns, with any
    number of variants per licence. If a template also has a ``name``, a passage must contain that
    exact name, since a single word can distinguish two licences.

    Notices may appear anywhere in a text of any length. A recognised licence takes precedence over
    an unrecognised one, followed by "All rights reserved". Ties are broken by highest cosine, then
    by identifier. SPDX lines override any match and are reported in full, with a cosine only if
    they agree with the match. A file that declares an unrecognised licence is ``NOASSERTION`` and
    does not inherit. The same applies to an unmatched licence file, which also shadows licence
    files in ancestor folders.

    Null text has no notice. Rows with a null repository or path take no part in inheritance.
    Duplicate rows each get a result, other columns are ignored, and empty input gives empty output.

    Related licences share whole clauses, so a licence is rejected if its longest matching passage
    is a better match for another licence.
    """
    if templates is None:
        templates = standard_templates(files.sparkSession)
    template_vectors, unseen_idf = _build_template_vectors(templates)
    path_parts = array_remove(split("path", "/"), "")
    is_license_file = or_empty(try_element_at(path_parts, lit(-1))).rlike(
        _LICENSE_FILE_PATTERN
    )
    parsed_files = files.select(
        "doc_id",
        "repository",
        "path",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        is_license_file.alias("is_license_file"),
        _extract_candidate_passages(
            or_empty("text"), is_license_file, _build_keyword_pattern(template_vectors)
        ).alias("passages"),
        _extract_spdx_expression(col("text")).alias("stated"),
    )
    hashed_files = store(
        parsed_files.withColumn("wording", unhex(sha2(to_json("passages"), 256)))
    )

    by_wording = hashed_files.filter(size("passages") > 0).groupBy("wording")
    distinct_wordings = store(by_wording.agg(first("passages").alias("passages")))
    passages = distinct_wordings.select("wording", explode("passages").alias("text"))
    n_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = compute_num_partitions(
        files.sparkSession, n_bytes, _PASSAGE_BYTES_PER_TASK
    )
    partitioned = passages.repartition(n_partitions, "wording")
    matches = store(
        _find_best_matches(partitioned, template_vectors, unseen_idf, min_cosine)
    )
    with_matches = hashed_files.drop("passages").join(
        broadcast_if_small(matches), "wording", "left"
    )
    confirmed_cosine = expr("if(stated <> license, NULL, cosine)")
    classified_files = with_matches.withColumns(
        {"license": coalesce("stated", "license"), "cosine": confirmed_cosine}
    )
    inherited_licenses = broadcast_if_small(
        store(_resolve_inherited_licenses(classified_files))
    )

    has_own_license = col("is_license_file") | col("license").isNotNull()
    origin = (
        when(col("is_license_file"), "license_file")
        .when(has_own_license, "notice")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    declaration = when(has_own_license, _declaration_struct()).otherwise(
        col("inherited")
    )
    return classified_files.join(
        inherited_licenses, ["repository", "folder"], "left"
    ).select(
        "doc_id",
        "repository",
        "path",
        *[
            declaration[name].alias(name)
            for name in ("license", "cosine", "declared_in")
        ],
        origin.alias("origin"),
    )


def _extract_spdx_expression(text: Column) -> Column:
    """Combine the SPDX lines of a text into one expression, or return null if there are none."""

    def join_expressions(lines: Column) -> Column:
        needs_brackets = size(lines) > 1
        terms = transform(lines, lambda line: regexp_replace(line, "^(.* .*)$", "($1)"))
        return array_join(when(needs_brackets, terms).otherwise(lines), " AND ")

    lines = array_distinct(regexp_extract_all(text, lit(_SPDX_LINE_PATTERN), 1))
    expressions = array_remove(transform(array(lines), join_expressions), "")
    return when(text.contains(_SPDX_TAG), get(expressions, 0))


def _build_keyword_pattern(template_vectors: DataFrame) -> str:
    """Build a regex that matches any template keyword in lower-case text.

    A template with required terms uses the longest one as its keyword, since every match must
    contain it. Other templates use their longest words.
    """
    is_eligible = expr("if(n_required > 0, is_required, NOT contains(term, ' '))")
    ranked = top_rows(
        template_vectors.filter(is_eligible),
        [-length("term"), "term"],
        _KEYWORDS_PER_TEMPLATE,
        ["template"],
    )
    max_term_length = F.max(length("term")).over(Window.partitionBy("template"))
    is_keyword = expr("rank = 1 OR n_required = 0 AND 3 * length(term) > 2 * longest")
    keywords = (
        ranked.withColumn("longest", max_term_length)
        .filter(is_keyword)
        .select("term")
        .distinct()
    )
    terms = sorted(row.term for row in keywords.take(MAX_KEYWORDS + 1))
    if len(terms) > MAX_KEYWORDS:
        raise ValueError(
            f"The templates have more than {MAX_KEYWORDS} marks; scan with fewer."
        )
    # Group keywords by first character so the regex tries few alternatives at each word.
    branches = [
        f"{first_char}(?:{'|'.join(_term_suffix_pattern(term) for term in group)})"
        for first_char, group in groupby(terms, lambda term: term[0])
    ]
    return f"(?<![a-z])(?:{'|'.join(branches) or '(?!)'})"


def _term_suffix_pattern(term: str) -> str:
    return "[^a-z0-9]*+".join(map(re.escape, term[1:].split(" ")))


def _extract_candidate_passages(
    text: Column, is_license_file: Column, keyword_pattern: str
) -> Column:
    """Extract candidate sentences, paragraphs and comments, plus a licence file's full text."""

    def split_passages(content: Column) -> Column:
        parts = [
            split(content, delimiter)
            for delimiter in (_SENTENCE_END_PATTERN, _PARAGRAPH_BREAK_PATTERN)
        ]
        return concat(*parts, regexp_extract_all(content, lit(_COMMENT_PATTERN), 0))

    def has_keyword(passage: Column) -> Column:
        return lower(passage).rlike(keyword_pattern)

    header = regexp_extract(text, _HEADER_PATTERN, 0)
    candidates = [
        when(header != "", split_passages(header)),
        when(has_keyword(text), F.filter(split_passages(text), has_keyword)),
        when(is_license_file, array(text)),
    ]
    return array_distinct(flatten(array_compact(array(*candidates))))


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear ``tf`` of each unigram and bigram, per ``keys`` and ``passage``."""
    words = regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0)
    next_words = F.slice("words", 2, size("words"))
    bigrams = array_compact(
        zip_with("words", next_words, lambda a, b: concat(a, lit(" "), b))
    )
    return (
        texts.select(*keys, xxhash64("text").alias("passage"), "text")
        .select(*keys, "passage", evaluate_once(words).alias("words"))
        .select(*keys, "passage", explode(concat("words", bigrams)).alias("term"))
        .groupBy(*keys, "passage", "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _build_template_vectors(templates: DataFrame) -> tuple[DataFrame, Column]:
    """Return materialised TF-IDF weights per ``template`` and ``term``, and the unseen-term IDF.

    ``idf`` is computed over licences, so the terms that distinguish them get the highest weights.
    The terms of a licence name are required, as are the words of a generic licensing phrase.
    The template table is small, so it is coalesced to one partition to avoid shuffles.
    """
    name = col("name") if "name" in templates.columns else lit(None).cast("string")
    variants = templates.select("license", "text", name.alias("name")).coalesce(1)
    variants = variants.dropna(subset=["license", "text"]).dropDuplicates(
        ["license", "text"]
    )
    template_terms = _term_frequencies(variants, "license", "name").withColumnRenamed(
        "passage", "template"
    )
    unseen_idf = log1p(lit(variants.select("license").distinct().count())) + 1
    document_frequency = size(collect_set("license").over(Window.partitionBy("term")))

    normalized_name = concat_ws(
        " ", regexp_extract_all(lower("name"), lit(_TERM_PATTERN), 0)
    )
    is_in_name = format_string(" %s ", normalized_name).contains(
        format_string(" %s ", "term")
    )
    is_generic_phrase_word = (col("license") == UNRECOGNISED) & ~col("term").contains(
        " "
    )
    with_idf = template_terms.withColumns(
        {
            "idf": unseen_idf - log1p(document_frequency),
            "is_required": is_in_name | is_generic_phrase_word,
        }
    )
    weight = col("tf") * col("idf")
    template_window = Window.partitionBy("license", "template")
    vector_columns = {
        "unit_weight": weight / sqrt(F.sum(weight**2).over(template_window)),
        "n_required": count_if("is_required").over(template_window),
    }
    return store(with_idf.withColumns(vector_columns).drop("tf", "name")), unseen_idf


def _find_best_matches(
    passages: DataFrame,
    template_vectors: DataFrame,
    unseen_idf: Column,
    min_cosine: float,
) -> DataFrame:
    """Return the ``license`` and ``cosine`` of the best passage for each matched ``wording``.

    The name of an unrecognised licence would outweigh the generic phrase that declares it. Such a
    phrase therefore skips the cosine threshold and requires only its words and one of its bigrams.

    Every grouping key includes ``wording``, so passages partitioned by it are not shuffled.
    """
    idf_lookup = broadcast_if_small(
        template_vectors.select("term", "idf").coalesce(1).distinct()
    )
    weight = col("tf") * coalesce("idf", unseen_idf)
    norm = sqrt(F.sum(col("weight") ** 2)).alias("norm")
    known_term = when(col("idf").isNotNull(), struct("term", "weight"))
    passage_vectors = (
        _term_frequencies(
            passages.withColumn("length", length("text")), "wording", "length"
        )
        .join(idf_lookup, "term", "left")
        .withColumn("weight", weight)
        .groupBy("wording", "passage", "length")
        .agg(norm, collect_list(known_term).alias("terms"))
    )
    cosine = F.round(F.sum(col("weight") * col("unit_weight") / col("norm")), 9)
    n_shared = count("*").alias("n_shared")
    is_match = when(col("license") == UNRECOGNISED, expr("n_shared > n_required"))
    is_match = is_match.otherwise(col("cosine") >= min_cosine)
    scored = (
        passage_vectors.select("wording", "passage", "length", "norm", inline("terms"))
        .join(broadcast_if_small(template_vectors.drop("idf")), "term")
        .groupBy("wording", "passage", "length", "license", "template", "n_required")
        .agg(cosine.alias("cosine"), count_if("is_required").alias("n_held"), n_shared)
        .filter((col("n_held") == col("n_required")) & is_match)
    )
    passage_window = Window.partitionBy("wording", "passage").orderBy(
        _precedence_sort_key()
    )
    candidates = (
        scored.withColumn("is_first", row_number().over(passage_window) == 1)
        .groupBy("wording", "license")
        .agg(
            F.max("cosine").alias("cosine"),
            expr("max(struct(length, is_first)) AS longest"),
        )
        .filter("longest.is_first")
    )
    best_match = min_by(struct("license", "cosine"), _precedence_sort_key()).alias(
        "best"
    )
    return candidates.groupBy("wording").agg(best_match).select("wording", "best.*")


def _precedence_sort_key() -> Column:
    low_priority_flags = [
        col("license") == name for name in (ALL_RIGHTS_RESERVED, UNRECOGNISED)
    ]
    return struct(isnull("license"), *low_priority_flags, -col("cosine"), "license")


def _declaration_struct() -> Column:
    license_id = coalesce("license", lit(UNRECOGNISED)).alias("license")
    return struct(license_id, "cosine", col("path").alias("declared_in"))


def _resolve_inherited_licenses(classified_files: DataFrame) -> DataFrame:
    """Return the declaration of the nearest licence file for each ``repository`` and ``folder``."""
    repo_files = classified_files.filter("repository IS NOT NULL AND path IS NOT NULL")
    declarations = (
        repo_files.filter("is_license_file")
        .groupBy("repository", col("folder").alias("ancestor"))
        .agg(
            min_by(_declaration_struct(), struct(_precedence_sort_key(), "path")).alias(
                "declaration"
            )
        )
    )
    depths = sequence(lit(0), size("folder"))
    return (
        repo_files.select("repository", "folder")
        .distinct()
        .withColumn(
            "ancestor",
            explode(transform(depths, lambda depth: F.slice("folder", 1, depth))),
        )
        .join(broadcast_if_small(store(declarations)), ["repository", "ancestor"])
        .groupBy("repository", "folder")
        .agg(max_by("declaration", size("ancestor")).alias("inherited"))
    )
