"""Deduplicate repeated runs of lines using a suffix array over line ids, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    dense_rank,
    expr,
    flatten,
    inline,
    md5,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from scorebook.functions.strict_json import bind_once
from scorebook.llm.corpus import WORD_PATTERN, select_texts, version, clean_text
from scorebook.llm.suffix_array import longest_earlier_matches
from scorebook.llm.workspace import Stage, materialize_result, workspace
from scorebook.operators.groups import aggregate, skew_aware_join

_DOCUMENT_KEY = ["doc_id", "version"]
_RESULT_COLUMNS = ["text", "n_lines", "n_removed_lines"]


def find_repeated_runs(docs: DataFrame, suffixes_per_block: int = 1 << 16) -> DataFrame:
    """Return (doc_id, version, runs) with each document's maximal runs of lines that also start earlier in the corpus.

    "Earlier" means in a document with a smaller id, or at a lower line number in the same text. Each run is
    (line, n_lines), with zero-based line numbers. Runs may overlap but are never nested. `suffixes_per_block`
    limits how much of the suffix array each task processes and does not affect the result.
    """
    with workspace(docs.sparkSession, "line-runs") as stage:
        segments = _find_repeated_segments(docs, stage)
        matched = longest_earlier_matches(segments, stage, suffixes_per_block)
        # A match shorter than the previous one is just a suffix of it, so it is not maximal.
        maximal_runs = expr("""filter(
            transform(matches, (n, i) -> named_struct('line', first_line + i, 'n_lines', n)),
            (run, i) -> run.n_lines >= greatest(get(matches, i - 1), 1))""")
        runs = aggregate(
            matched, _DOCUMENT_KEY, runs=sort_array(flatten(collect_list(maximal_runs)))
        )
        return materialize_result(runs.where("size(runs) > 0"), "line-runs")


def remove_repeated_lines(docs: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove the runs found by `find_repeated_runs` from `text`, and add `n_lines` and `n_removed_lines`.

    Lines are split on \\n and compared exactly. A run is removed if it has at least `min_lines` lines.
    Whitespace-only runs are kept, so a blank line is removed only as part of a run that contains a word.
    The first occurrence of every line is kept.

    A null text stays null and has zero lines; a text with all lines removed becomes empty. Identical rows
    get identical results and are not deduplicated against each other. Different texts with the same id
    are ordered by hash. Rows with a null id keep their text. Other columns pass through unless their names
    collide with the two new columns. Long texts are not truncated. Empty input produces empty output.
    """
    rows = docs.select(struct("*").alias("row"), "doc_id", version().alias("version"))
    with_runs = rows.join(
        find_repeated_runs(docs).hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    ).select("row", "row.text", "runs")
    run_text = "array_join(slice(lines, run.line + 1, run.n_lines), '')"
    removable_runs = f"filter(coalesce(runs, array()), run -> run.n_lines >= {min_lines} AND {run_text} RLIKE r'{WORD_PATTERN}')"
    run_to_indices = "run -> sequence(run.line, run.line + run.n_lines - 1)"
    removed_indices = (
        f"array_distinct(flatten(transform({removable_runs}, {run_to_indices})))"
    )
    remaining_text = "array_join(transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i]), '\\n')"
    result_sql = f"struct(if(size(removed) = 0, text, {remaining_text}), if(text IS NULL, 0L, size(lines)), bigint(size(removed)))"
    result_sql = bind_once(
        "lines",
        "split(whole, '\\n')",
        bind_once("removed", removed_indices, result_sql),
    )
    # Binding inside a generator ensures the text is split only once, regardless of later filter pushdown.
    deduplicated = with_runs.withColumn("whole", clean_text()).select(
        "row", inline(array(expr(result_sql))).alias(*_RESULT_COLUMNS)
    )
    columns = {name: col("row").getField(name) for name in docs.columns} | {
        name: col(name) for name in _RESULT_COLUMNS
    }
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def _find_repeated_segments(docs: DataFrame, stage: Stage) -> DataFrame:
    """Return the maximal segments of consecutive non-unique lines, as sequences of line ids in corpus order.

    A unique line cannot be part of a repeat, so it acts as a separator and is excluded from the suffix array.
    """
    texts = select_texts(docs, versioned=True).where("doc_id IS NOT NULL")
    digests = transform(split("text", "\n"), lambda line: unhex(md5(line)))
    lines = stage(texts.select(*_DOCUMENT_KEY, digests.alias("digests")))
    lines = lines.select(*_DOCUMENT_KEY, posexplode("digests").alias("line", "digest"))
    repeated_digests = lines.groupBy("digest").count().where("count > 1")
    line_ids = stage(
        repeated_digests.select("digest", monotonically_increasing_id().alias("item"))
    )

    repeated_lines = skew_aware_join(lines, line_ids, ["digest"]).drop("digest")
    line_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("line")
    repeated_lines = repeated_lines.withColumn(
        "gaps", col("line") - dense_rank().over(line_window)
    )
    items = sort_array(collect_set(struct("line", "item"))).getField("item")
    segments = aggregate(
        repeated_lines, [*_DOCUMENT_KEY, "gaps"], first_line=F.min("line"), items=items
    ).drop("gaps")
    return stage(
        segments.orderBy(*_DOCUMENT_KEY, "first_line").withColumn(
            "sequence", monotonically_increasing_id()
        )
    )
