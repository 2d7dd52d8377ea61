"""Extract the main content of web pages using line-block text density.

Stripping the markup leaves a list of lines, with blank lines where layout containers open and close. Text density in
a sliding window over these lines rises sharply where the article starts and drops to zero where it ends.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from querytoll.llm.batches import to_python_list, make_text_udf
from querytoll.llm.columns import sanitize_text
from querytoll.llm.markup import strip_markup


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: float = 0.5, separator: str = " "
) -> DataFrame:
    """Add the main `text` of each page's `html`, with its blocks joined by `separator`, and its length as `n_chars`.

    A window of `window` lines is dense if it has at least `surge` times the text of the page's densest window,
    excluding links. The threshold is relative, so even a one-word article is found. Null, empty or boilerplate-only
    pages give empty text. Malformed HTML is parsed on a best-effort basis in linear time. No shuffle is required.
    """

    def extract(html_batch: pa.Array) -> pa.Array:
        texts = [
            separator.join(extract_main_blocks(html, window, surge))
            for html in to_python_list(html_batch)
        ]
        return pa.array(texts, pa.string())

    extracted = pages.withColumn(
        "text", make_text_udf(extract, pa.string())(sanitize_text("html"))
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_blocks(html: str, window: int = 3, surge: float = 0.5) -> list[str]:
    """Return the text blocks in the page's dense line ranges, in document order."""
    lines = strip_markup(html, gap=window)
    dense_ranges = find_dense_ranges([line.weight for line in lines], window, surge)
    return [
        line.text
        for start, end in dense_ranges
        for line in lines[start:end]
        if line.text
    ]


def find_dense_ranges(
    weights: list[int], window: int, surge: float
) -> Iterator[tuple[int, int]]:
    """Yield the line range of each run of non-empty windows that reaches `surge` times the maximum density."""
    prefix_sums = list(accumulate([0] * window + weights + [0] * (window - 1)))
    # Window n ends at line n, inclusive.
    window_sums = [
        upper - lower for lower, upper in zip(prefix_sums, prefix_sums[window:])
    ]
    threshold = surge * max(window_sums, default=0)
    start = 0
    for has_text, run in groupby(window_sums, bool):
        run_sums = list(run)
        if has_text and max(run_sums) >= threshold:
            yield start, start + len(run_sums) - window + 1
        start += len(run_sums)
