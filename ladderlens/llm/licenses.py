"""License detection for every file in a directory tree, using only built-in Spark functions.

File headers, license files and any other notices are split into passages. Each distinct passage is compared with
the templates by TF-IDF cosine similarity, computed as a sparse join on terms. To resolve inherited licenses, each
folder is then joined with its ancestor paths and takes the license of the nearest license file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    asc,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    left,
    lit,
    ln,
    nvl,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    xxhash64,
)

from ladderlens.functions.columns import (
    with_pushdown_barrier,
    json_literal,
    aliased_exprs,
)
from ladderlens.llm.frames import (
    fixed_shuffle_partitions,
    eager_shuffle_cleanup,
    let_sql,
)
from ladderlens.llm.license_templates import PROPRIETARY, TEMPLATES, LicenseTemplate
from ladderlens.operators.joins import join_lookup
from ladderlens.storage.scratch import stage, stage_in_buckets

UNRECOGNIZED = "NOASSERTION"

# Uppercase file names may have any extension. Others are limited to known ones, since license.py is source code.
LICENSE_FILE_PATTERN = (
    r"(^|/)(((UN)?LICEN[SC]E|COPYING)\d*(\.[\w.+-]+)?|(?i:((un)?licen[sc]e|copying)"
    r"([-_][\w.-]*|\.(txt|md|rst|lesser|lib)|\.(apache|bsd|cc0|cc-by|[al]?gpl|isc|mit|mpl)(v?\d+)?([-_.][\w.+-]*)?)?))$"
)
# Keywords that locate a notice below the header. The lookahead on the first letter halves the cost of the search.
LICENSE_KEYWORD_PATTERN = r"(?i)(?=[lcrpg])(?:licen[sc]|copyright|cc[ -]by|rights reserved|redistribut|permission|public domain|gpl)"
# Matches a license declaration, whether or not there is a template for that license.
DECLARATION_PATTERN = (
    r"(?im)\blicen[sc]ed\s+under\b|^[^\w\n]*licen[sc]e\s*:\s*\w|\bproprietary\s+and\s+confidential\b"
    r"|\b(?:(?:released|distributed|published|available)\s+under|governed\s+by|(?:subject\s+to|under)\s+the\s+terms)"
    r"\b[^.]{0,100}?(?:\blicen[sc]e|(?-i:[A-Z]{2}))"
)
# Captures an SPDX tag through the end of its license expression.
SPDX_TAG_PATTERN = r"(?im)^[^\w\n]*(SPDX-License-Identifier:[\w .+:()-]*)"
_CODE_LINE_PATTERN = r"(?m)^(?![ \t]*+(?:#|//|/?\*|--|;|%)).*+"
_WORDLESS_LINE_PATTERN = r"(?m)^[^\p{L}\d\r\n]*+$"

_LINES_SQL = r"split(text, '\\R')"
# Matches version prefixes ("v", "version"), a trailing ".0", and comment markers that look like words ("rem", "dnl").
_NOISE_PATTERN = r"(?m)(?=[.v])(?:(?<=\\d)\\.0\\b|v(?:ersion\\W*+|\\.? ?)(?=\\d))|^[ \\t]*+(?:@?rem|dnl)\\b"
_NORMALIZED_TEXT_SQL = f"regexp_replace(replace(lower(wording), 'licenc', 'licens'), '{_NOISE_PATTERN}', '')"
_WORD_HASHES_SQL = rf"transform(regexp_extract_all({_NORMALIZED_TEXT_SQL}, '\\p{{L}}++|\\d++(?:\\.\\d++)?', 0), word -> xxhash64(word))"
_BIGRAM_HASHES_SQL = (
    "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
)
# Priority of a passage within its file; the lowest value wins. Null means it has no license information.
_MATCH_PRIORITY_SQL = f"""CASE
    WHEN is_tag THEN if(license IS NULL, 0, 1)
    WHEN license <> '{PROPRIETARY}' THEN 2
    WHEN declares THEN 3
    WHEN license IS NOT NULL THEN 4 END"""


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.45,
    header_length: int = 1000,
) -> DataFrame:
    """Detect the license of each file, given its ``doc_id``, ``path`` and ``text``.

    A file's header is its first ``header_length`` characters. Every line, paragraph and comment block in the header
    is a passage. A keyword such as "license" anywhere in the text adds the enclosing line, paragraph and block, as
    well as the enclosing run of template-like lines, of any length and in any comment style. For a file named like
    ``LICENSE``, ``LICENSE.BSD`` or ``COPYING``, the full text is also a passage. A passage matches the most similar
    template whose required phrases it contains, if the cosine similarity is at least ``threshold``.

    A file's own license is determined in the following order of precedence. Ties are broken alphabetically.

    1. An SPDX tag, which must match a template exactly. Any other identifier or expression is ``NOASSERTION``.
    2. The template match with the largest weighted term overlap.
    3. A declaration such as "licensed under" that matches no template, which is ``NOASSERTION``.
    4. "All rights reserved", which ranks low because many open-source licenses also start with it.
    5. A license file name alone, which is ``NOASSERTION``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``license_path`` (the file declaring the license) and
    ``origin``: either ``own``, or ``inherited`` from a license file in the same folder or the nearest ancestor.
    The last four are null if neither applies. An unrecognized license file overrides those in ancestor folders,
    but a recognized one in the same folder takes precedence over it.

    Null text is treated as empty. A file with a null path cannot inherit a license. There is one output row per
    input row, so empty input gives empty output. Other columns are ignored. Processing a passage takes about fifty
    times its size in memory.
    """
    spark = files_df.sparkSession
    template_terms_df = stage(_build_template_terms(spark, templates))
    prefiltered_df = stage(_prefilter_files(files_df, header_length))
    with fixed_shuffle_partitions(spark), eager_shuffle_cleanup(spark):
        passages_df = _extract_passages(
            prefiltered_df, template_terms_df, header_length
        )
        classified_df = stage(
            _classify_passages(
                passages_df, template_terms_df, len(templates), threshold
            )
        )
    declared_df = _select_declared_licenses(
        join_lookup(
            passages_df.select("content", "passage"), classified_df, ["passage"]
        )
    )

    unrecognized_sql = (
        f"struct('{UNRECOGNIZED}' AS license, double(NULL) AS similarity, 0D AS shared)"
    )
    own_license_sql = (
        f"nvl(stated, if(is_license_file, {unrecognized_sql}, NULL)) AS own"
    )
    joined_df = join_lookup(
        prefiltered_df.drop("text", "has_cue"), declared_df, ["content"], "left"
    )
    file_licenses_df = stage(
        joined_df.selectExpr(
            "doc_id", "path", "folder", "is_license_file", own_license_sql
        )
    )
    return join_lookup(
        file_licenses_df,
        _resolve_inherited_licenses(file_licenses_df),
        ["folder"],
        "left",
    ).selectExpr(
        "doc_id",
        "path",
        *(
            f"nvl2(own, own.{field}, inherited.{field}) AS {field}"
            for field in ("license", "similarity")
        ),
        "nvl2(own, path, inherited.path) AS license_path",
        "CASE WHEN own IS NOT NULL THEN 'own' WHEN inherited IS NOT NULL THEN 'inherited' END AS origin",
    )


def _prefilter_files(files_df: DataFrame, header_length: int) -> DataFrame:
    """Flag license files and files with license keywords, and truncate the ``text`` of all others to the header.

    This is the only full scan of the input texts.
    """
    folder_parts_sql = "filter(split(regexp_replace(path, '(?<![^/])[^/]*+$', ''), '/'), name -> name NOT IN ('', '.'))"
    return (
        files_df.selectExpr(
            "doc_id",
            "path",
            f"array_join({folder_parts_sql}, '/') AS folder",
            "nvl(string(text), '') AS text",
        )
        .withColumn(
            "is_license_file", nvl(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
        )
        .withColumn(
            "has_cue",
            col("is_license_file") | col("text").rlike(LICENSE_KEYWORD_PATTERN),
        )
        .withColumn("content", xxhash64("is_license_file", "text"))
        .withColumn("text", expr(f"if(has_cue, text, left(text, {header_length}))"))
    )


def _extract_passages(
    prefiltered_df: DataFrame, template_terms_df: DataFrame, header_length: int
) -> DataFrame:
    """Return each passage's file hash (``content``), text (``wording``) and text hash (``passage``)."""
    headers_df = prefiltered_df.select(
        "content",
        array_distinct(_split_passages(left("text", lit(header_length)))).alias(
            "wordings"
        ),
    )
    flagged_df = (
        prefiltered_df.filter("has_cue")
        .select("content", "is_license_file", "text")
        .dropDuplicates(["content"])
    )
    runs_df = stage(_find_template_like_runs(flagged_df, template_terms_df))
    run_texts_sql = r"transform(nvl(runs, array()), run -> array_join(slice(lines, run.start + 1, run.size), '\n'))"
    passage_arrays = [
        _split_passages(col("text")),
        expr(let_sql("lines", _LINES_SQL, run_texts_sql)),
        regexp_extract_all("text", lit(SPDX_TAG_PATTERN)),
    ]
    notices = F.filter(
        concat(*passage_arrays), lambda passage: passage.rlike(LICENSE_KEYWORD_PATTERN)
    )
    full_text = expr("if(is_license_file, array(text), array())")
    notices_df = flagged_df.join(runs_df.hint("merge"), "content", "left").select(
        "content", array_union(notices, full_text)
    )
    passages_df = headers_df.union(notices_df).selectExpr(
        "content", "explode_outer(wordings) AS wording"
    )
    return passages_df.filter(col("wording").rlike(r"\S")).withColumn(
        "passage", xxhash64("wording")
    )


def _split_passages(text: Column) -> Column:
    """Split text into a single array of its lines, paragraphs and comment blocks."""
    return concat(
        split(text, r"\R"),
        split(text, _WORDLESS_LINE_PATTERN),
        split(text, _CODE_LINE_PATTERN),
    )


def _find_template_like_runs(
    files_df: DataFrame, template_terms_df: DataFrame
) -> DataFrame:
    """Find each file's ``runs`` of lines that resemble the templates, as ``start`` and ``size`` structs.

    A line scores +1 for each bigram that occurs in a template and -1 for any other. Adjacent lines belong to the
    same run if spans with a positive total score extend both up and down from their boundary. A run therefore
    continues across author names within a notice, and ends where code or prose begins. Runs never overlap.
    """
    vocabulary_df = template_terms_df.selectExpr("term", "1 AS point").distinct()
    lines_with_prev_word_sql = "transform(lines, (words, i) -> concat(nvl(slice(get(lines, i - 1), -1, 1), array()), words))"
    line_scores_df = (
        files_df.select(
            "content",
            with_pushdown_barrier(
                expr(f"transform({_LINES_SQL}, wording -> {_WORD_HASHES_SQL})")
            ).alias("lines"),
        )
        .selectExpr(
            "content", f"posexplode({lines_with_prev_word_sql}) AS (line, words)"
        )
        .selectExpr("content", "line", f"explode({_BIGRAM_HASHES_SQL}) AS term")
        .join(broadcast(vocabulary_df), "term", "left")
        .groupBy("content", "line")
        .agg(*aliased_exprs(gain="sum(nvl(point, -1))"))
    )
    preceding_window, following_window = (
        Window.partitionBy("content").orderBy(order)
        for order in (asc("line"), desc("line"))
    )
    prev_cumsum = col("balance") - col("gain")
    return (
        line_scores_df.withColumn("balance", F.sum("gain").over(preceding_window))
        .withColumn(
            "continues",
            (F.min(prev_cumsum).over(preceding_window) < prev_cumsum)
            & (prev_cumsum < F.max("balance").over(following_window)),
        )
        .withColumn("run", count_if(~col("continues")).over(preceding_window))
        .filter("gain > 0")
        .groupBy("content", "run")
        .agg(*aliased_exprs(start="min(line)", size="max(line) - min(line) + 1"))
        .filter("size > 1")
        .groupBy("content")
        .agg(*aliased_exprs(runs="collect_list(struct(start, size))"))
    )


def _classify_passages(
    passages_df: DataFrame,
    template_terms_df: DataFrame,
    template_count: int,
    threshold: float,
) -> DataFrame:
    """Return the priority (``standing``), ``license``, ``similarity`` and term overlap (``shared``) of each distinct passage.

    Passages with no license information are dropped. Deduplication hash-partitions the passages, and bucketed
    staging preserves that partitioning, so no further shuffle is needed.
    """
    distinct_df = stage_in_buckets(
        passages_df.select("passage", "wording").dropDuplicates(["passage"]), "passage"
    )
    candidates_df = distinct_df.join(
        _compute_passage_norms(
            distinct_df, template_terms_df, template_count, threshold
        ).hint("merge"),
        "passage",
    )
    scored_df = distinct_df.select(
        "passage",
        col("wording").rlike(DECLARATION_PATTERN).alias("declares"),
        (regexp_extract("wording", SPDX_TAG_PATTERN, 1) == col("wording")).alias(
            "is_tag"
        ),
    ).join(
        _find_best_template_matches(candidates_df, template_terms_df, threshold).hint(
            "merge"
        ),
        "passage",
        "left",
    )
    return (
        scored_df.withColumn(
            "license", expr("if(is_tag AND similarity < 1, NULL, license)")
        )
        .withColumn("standing", expr(_MATCH_PRIORITY_SQL))
        .filter("standing IS NOT NULL")
        .selectExpr(
            "passage",
            "standing",
            f"if(standing IN (0, 3), '{UNRECOGNIZED}', license) AS license",
            "if(standing IN (0, 3), NULL, similarity) AS similarity",
            "if(standing IN (1, 2), shared, 0D) AS shared",
        )
    )


def _compute_passage_norms(
    passages_df: DataFrame,
    template_terms_df: DataFrame,
    template_count: int,
    threshold: float,
) -> DataFrame:
    """Compute the L2 ``norm`` of each passage's TF-IDF vector, pruning passages that cannot reach the threshold.

    The norm over in-vocabulary terms divided by the full norm is an upper bound on the cosine similarity, so
    pruning loses no matches.
    """
    idf_df = broadcast(template_terms_df.select("term", "idf").distinct())
    weight = col("frequency") * coalesce("idf", _idf(lit(0), template_count))
    tfidf_df = (
        _compute_term_frequencies(passages_df, ["passage"])
        .join(idf_df, "term", "left")
        .withColumn("weight", weight)
    )
    norm_exprs = aliased_exprs(
        norm="sqrt(sum(weight * weight))",
        known="sqrt(sum(nvl2(idf, weight * weight, 0)))",
    )
    return (
        tfidf_df.groupBy("passage")
        .agg(*norm_exprs)
        .filter(f"known >= ({threshold} - 1e-9) * norm")
        .drop("known")
    )


def _find_best_template_matches(
    passages_df: DataFrame, template_terms_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``license``, ``similarity`` and term overlap (``shared``) of each passage's most similar template.

    Unlike cosine similarity, the overlap never decreases as a passage grows, so a full notice outranks its fragments.
    """
    similarities_df = (
        _compute_term_frequencies(passages_df, ["passage", "norm"])
        .join(broadcast(template_terms_df), "term")
        .groupBy("passage", "template", "license")
        .agg(
            *aliased_exprs(
                similarity="round(sum(frequency * idf * weight / length / norm), 9)",
                shared="round(sum(pow(least(frequency * idf, weight), 2)), 6)",
                is_named="count_if(is_naming) = max(naming_terms)",
            )
        )
    )
    best_match_sql = "min(struct(-similarity, license, template, similarity, shared))"
    matches_df = (
        similarities_df.filter(f"is_named AND similarity >= {threshold}")
        .groupBy("passage")
        .agg(*aliased_exprs(best=best_match_sql))
    )
    return matches_df.select(
        "passage", "best.license", "best.similarity", "best.shared"
    )


def _select_declared_licenses(classified_df: DataFrame) -> DataFrame:
    """For each ``content`` hash, return the license of its highest-priority passage as the ``stated`` struct."""
    sort_key_sql = "struct(standing, -shared, license, -similarity, struct(license, similarity, shared) AS stated)"
    return classified_df.groupBy("content").agg(
        *aliased_exprs(stated=f"min({sort_key_sql}).stated")
    )


def _resolve_inherited_licenses(file_licenses_df: DataFrame) -> DataFrame:
    """For each folder with a license file in it or in an ancestor, return the license of the nearest one."""
    sort_key_sql = f"struct(own.license = '{UNRECOGNIZED}', -own.shared, own.license, path, own.similarity)"
    folder_licenses_df = (
        file_licenses_df.filter("is_license_file")
        .groupBy(*aliased_exprs(ancestor="folder"))
        .agg(*aliased_exprs(declared=f"min({sort_key_sql})"))
    )
    depths_sql = "sequence(0, if(folder = '', 0, size(split(folder, '/'))))"
    ancestors_df = (
        file_licenses_df.select("folder")
        .dropna()
        .distinct()
        .selectExpr("folder", f"explode({depths_sql}) AS depth")
        .selectExpr("*", "substring_index(folder, '/', depth) AS ancestor")
    )
    ancestor_licenses_df = join_lookup(ancestors_df, folder_licenses_df, ["ancestor"])
    return ancestor_licenses_df.groupBy("folder").agg(
        *aliased_exprs(inherited="max_by(declared, depth)")
    )


def _build_template_terms(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return one row per template and term, with its ``idf``, TF-IDF ``weight`` and the template's L2 norm (``length``).

    Unigrams and bigrams from a template's required phrases are flagged ``is_naming`` and counted in ``naming_terms``.
    """
    schema = "array<struct<license string, wording string, naming array<string>>>"
    exploded_templates = posexplode(
        json_literal([template._asdict() for template in templates], schema)
    ).alias("template", "each")
    required_terms_sql = f"array_distinct(flatten(transform(each.naming, wording -> {let_sql('words', _WORD_HASHES_SQL, f'words || {_BIGRAM_HASHES_SQL}')})))"
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(exploded_templates)
        .selectExpr("template", "each.*", f"{required_terms_sql} AS needed")
    )
    terms_df = _compute_term_frequencies(
        templates_df, ["template", "license", "needed"]
    )
    return (
        terms_df.withColumn(
            "idf", _idf(count("*").over(Window.partitionBy("term")), len(templates))
        )
        .withColumn("weight", expr("frequency * idf"))
        .withColumn(
            "length",
            sqrt(F.sum(expr("weight * weight")).over(Window.partitionBy("template"))),
        )
        .withColumns(
            {
                "is_naming": expr("array_contains(needed, term)"),
                "naming_terms": size("needed"),
            }
        )
        .drop("needed", "frequency")
    )


def _compute_term_frequencies(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each unigram and bigram hash in ``wording`` as ``term``, with its log-scaled ``frequency``.

    Terms are sorted and counted by run length within each row, which avoids an aggregation over all rows' terms.
    """
    run_ends_sql = "filter(transform(terms, (term, i) -> i), i -> NOT terms[i] <=> get(terms, i + 1))"
    run_frequencies_sql = "transform(lasts, (at, i) -> struct(terms[at], 1 + ln(at - nvl(get(lasts, i - 1), -1))))"
    term_frequencies_sql = let_sql(
        "words",
        _WORD_HASHES_SQL,
        let_sql(
            "terms",
            f"sort_array(words || {_BIGRAM_HASHES_SQL})",
            let_sql("lasts", run_ends_sql, run_frequencies_sql),
        ),
    )
    return df.selectExpr(
        *key_cols, f"inline({term_frequencies_sql}) AS (term, frequency)"
    )


def _idf(document_frequency: Column, template_count: int) -> Column:
    """Return the smoothed inverse document frequency of a term that occurs in ``document_frequency`` templates."""
    return 1 + ln((1 + template_count) / (1 + document_frequency))
