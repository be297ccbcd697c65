"""Detect the license of each file.

License-related passages are matched against templates by TF-IDF cosine similarity. The vectors
are sparse, with one row per term, so similarity is computed by joining on the term. A file without
its own license notice inherits from the license file in its nearest enclosing directory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    lit,
    ln,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from loadbay.llm.license_templates import standard_templates
from loadbay.llm.tables import (
    prepare_for_skew_join,
    stored,
    materialize_narrow,
    text_or_empty,
)
from loadbay.operators.frames import pushdown_barrier
from loadbay.operators.sizing import broadcast_if_small

UNRECOGNIZED = "NOASSERTION"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|permission|warrant|distribut|public domain"
    r"|released under"
)
# Maximum number of lines between two keyword matches that belong to the same header.
_HEADER_GAP = 3
_SENTENCE_BREAK = r"(?<=[.!?])\s+(?=\p{Lu})"
_WORD = r"\p{L}+|\d+(?:\.\d+)?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.55
) -> DataFrame:
    """Return the ``license`` and its source for each row of ``files(doc_id, path, text)``.

    ``basis`` is ``own`` for a notice anywhere in the file, ``inherited`` for the nearest license
    file (LICENSE, COPYING, etc.), and ``none`` otherwise. ``license_path`` and ``cosine`` describe
    the match. If several passages match, the match with the highest weight is used. A license file
    that matches no row of ``templates(license, text)`` propagates ``NOASSERTION``.

    Null or empty text has no notice. A null or empty path neither inherits nor propagates a
    license. Duplicate rows and null IDs are preserved, and other columns are dropped.
    """
    file_passages = stored(_extract_passages(files))
    passages = file_passages.select("file", explode("passages").alias("text"))
    passages = passages.withColumn("passage", unhex(sha2("text", 256)))
    if templates is None:
        templates = standard_templates(files.sparkSession)
    matches = match_best_templates(
        passages.select("passage", "text").distinct(), templates
    )
    matches = prepare_for_skew_join(matches.filter(col("match.cosine") >= min_cosine))
    notices = (
        passages.join(matches, "passage")
        .groupBy("file")
        .agg(F.max("match").alias("match"))
    )

    own_license = struct(
        coalesce("match.weight", lit(0.0)).alias("weight"),
        coalesce("match.license", lit(UNRECOGNIZED)).alias("license"),
        col("path").alias("license_path"),
        "match.cosine",
    )
    own_license = when(isnotnull("match") | col("is_license_file"), own_license).alias(
        "own"
    )
    scanned = file_passages.join(notices.hint("merge"), "file", "left")
    scanned = stored(
        scanned.select("doc_id", "path", "directory", "is_license_file", own_license)
    )

    resolved = coalesce("own", "inherited")
    basis = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
    return scanned.join(
        broadcast_if_small(_resolve_inherited_licenses(scanned)), "directory", "left"
    ).select(
        "doc_id",
        "path",
        resolved.license.alias("license"),
        basis.otherwise("none").alias("basis"),
        resolved.license_path.alias("license_path"),
        resolved.cosine.alias("cosine"),
    )


def match_best_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the highest-cosine ``match`` for each ``passage`` that shares a term with a template.

    Terms are word unigrams and bigrams, weighted by ``(1 + ln tf) * (1 + ln((1 + n) / (1 + df)))``.
    Document frequencies are computed over the ``n`` templates, so results do not depend on the
    rest of the corpus and its most common license is not down-weighted. The match's ``weight`` is
    the scalar projection of the passage vector onto the template vector.
    """
    unique_templates = templates.select("license", "text").dropna().distinct()
    template_key = struct("license", md5("text").alias("wording"))
    template_terms = materialize_narrow(_count_terms(unique_templates, template_key))
    num_templates = unique_templates.count()

    def tf_idf(doc_freq: Column) -> Column:
        return (
            (1 + ln("count")) * (1 + ln((1 + num_templates) / (1 + doc_freq)))
        ).alias("weight")

    doc_freqs = broadcast_if_small(
        template_terms.groupBy("term").agg(count("*").alias("holders"))
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("owner")))
    unit_vectors = (
        template_terms.join(doc_freqs, "term")
        .select("owner", "term", tf_idf(col("holders")))
        .select(
            col("owner").alias("template"), "term", (col("weight") / norm).alias("unit")
        )
    )
    passage_vectors = stored(
        _count_terms(passages, col("passage"))
        .join(doc_freqs, "term", "left")
        .select(
            col("owner").alias("passage"), "term", tf_idf(coalesce("holders", lit(0)))
        )
    )
    norms = passage_vectors.groupBy("passage").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    cosine = F.round(col("product") / col("norm"), 9).alias("cosine")
    match = struct(F.round("product", 9).alias("weight"), "template.license", cosine)
    return (
        passage_vectors.join(
            broadcast_if_small(materialize_narrow(unit_vectors)), "term"
        )
        .groupBy("passage", "template")
        .agg(F.sum(col("weight") * col("unit")).alias("product"))
        .join(norms.hint("merge"), "passage")
        .groupBy("passage")
        .agg(F.max(match).alias("match"))
    )


def _count_terms(texts: DataFrame, doc_key: Column) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with("words", next_words, lambda a, b: concat(a, lit(" "), b))
    terms = explode(concat("words", array_compact(bigrams))).alias("term")
    tokenized = texts.select(doc_key.alias("owner"), words.alias("words"))
    return tokenized.select("owner", terms).groupBy("owner", "term").count()


def _extract_passages(files: DataFrame) -> DataFrame:
    """Return each file's location and candidate license passages.

    Passages include headers, their keyword lines and sentences, and the full text of license files.
    """
    text = col("text")
    lines = col("lines")
    keyword_indices = col("cued")
    keyword_indices_expr = array_compact(
        transform(lines, lambda line, i: when(line.rlike(_LICENSE_KEYWORD_PATTERN), i))
    )

    def find_header_boundaries(direction: int) -> Column:
        def is_boundary(line_idx: Column, i: Column) -> Column:
            return coalesce(
                F.abs(get(keyword_indices, i + direction) - line_idx) > _HEADER_GAP + 1,
                lit(True),
            )

        return F.filter(keyword_indices, is_boundary)

    def extract_header(first: Column, last: Column) -> Column:
        # Avoid slice: inside a lambda, it would copy all lines of the text for every header.
        header_lines = transform(sequence(first, last), lambda i: get(lines, i))
        return array_join(header_lines, "\n")

    def extract_line_passages(line_idx: Column) -> Column:
        # A title such as "Apache License" has its version on the next line.
        line_passages = array(lines[line_idx], extract_header(line_idx, line_idx + 1))
        return concat(line_passages, split(lines[line_idx], _SENTENCE_BREAK))

    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    passages = concat(
        zip_with(find_header_boundaries(-1), find_header_boundaries(1), extract_header),
        flatten(transform(keyword_indices, extract_line_passages)),
        array_compact(array(when(is_license_file, text))),
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    return (
        files.select(
            col("doc_id"), col("path").cast("string"), text_or_empty().alias("text")
        )
        .select("*", pushdown_barrier({"lines": split(text, "\n")}))
        .select("*", pushdown_barrier({"cued": keyword_indices_expr}))
        .select(
            monotonically_increasing_id().alias("file"),
            "doc_id",
            "path",
            when(
                size(path_parts) > 0, F.slice(path_parts, 1, size(path_parts) - 1)
            ).alias("directory"),
            is_license_file.alias("is_license_file"),
            array_distinct(passages).alias("passages"),
        )
    )


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Return the license ``inherited`` by each ``directory``.

    It comes from the license files in the directory itself or in the nearest ancestor that has any.
    """
    directory = col("directory")
    declared_licenses = (
        scanned.filter("is_license_file")
        .groupBy(directory.alias("ancestor"))
        .agg(F.max("own").alias("declared"))
    )
    depths = sequence(lit(0), size(directory))
    ancestors = explode(transform(depths, lambda depth: F.slice(directory, 1, depth)))
    return materialize_narrow(
        scanned.select(directory)
        .dropna()
        .distinct()
        .withColumn("ancestor", ancestors)
        .join(broadcast_if_small(materialize_narrow(declared_licenses)), "ancestor")
        .groupBy(directory)
        .agg(max_by("declared", size("ancestor")).alias("inherited"))
    )
