"""Match a table of keywords against a text column without a nested-loop join."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
)

from lagline.functions.text import sql_literal
from lagline.operators.execution import with_column_no_pushdown
from lagline.operators.grouping import null_safe_join

INLINE_LIMIT = 200


class KeywordTable:
    """A lookup table of string columns, some of which contain keywords to search for.

    Matching is a literal substring search after lowercasing both sides, with no patterns, word
    boundaries or trimming. Null text never matches.

    A table of up to `inline_limit` rows is inlined into the search expression, so tagging needs no
    shuffle. A larger table stays distributed and is joined against substrings of the text.
    """

    def __init__(self, table: DataFrame, inline_limit: int = INLINE_LIMIT):
        self.table = table
        head = table.take(inline_limit + 1)
        self._inlined = head if len(head) <= inline_limit else None

    def tag(
        self,
        df: DataFrame,
        text_col: str,
        keyword_col: str,
        label_cols: Sequence[str],
        keep_untagged: bool = False,
    ) -> DataFrame:
        """Return one row per input row and distinct `label_cols` value of its matching keywords.

        If `keep_untagged` is set, rows with no match are kept with null labels.
        """
        search_df, labels_sql = self._search(df, text_col, keyword_col, label_cols)
        generator = "inline_outer" if keep_untagged else "inline"
        return search_df.selectExpr("*", f"{generator}({labels_sql})").drop(
            "_text", "_found"
        )

    def with_labels(
        self,
        df: DataFrame,
        text_col: str,
        keyword_col: str,
        label_col: str,
        output_col: str,
    ) -> DataFrame:
        """Add `output_col` with the sorted, distinct `label_col` values of matching keywords."""
        search_df, labels_sql = self._search(df, text_col, keyword_col, [label_col])
        labelled_df = with_column_no_pushdown(
            search_df, output_col, expr(labels_sql)[label_col]
        )
        return labelled_df.drop("_text", "_found")

    def _search(
        self, df: DataFrame, text_col: str, keyword_col: str, label_cols: Sequence[str]
    ) -> tuple[DataFrame, str]:
        """Return `df` with helper columns, and a SQL expression for its array of matched labels."""
        lowercased_df = df.withColumn("_text", lower(text_col))
        fields = ", ".join(f"{name}: string" for name in label_cols)
        empty_array = f"cast(array() AS array<struct<{fields}>>)"
        if self._inlined is None:
            matches = self._labels_by_text(lowercased_df, keyword_col, label_cols)
            return (
                null_safe_join(lowercased_df, matches, ["_text"], "left"),
                f"coalesce(_found, {empty_array})",
            )
        return (
            lowercased_df,
            f"concat({', '.join([empty_array, *self._label_tests(keyword_col, label_cols)])})",
        )

    def _label_tests(self, keyword_col: str, label_cols: Sequence[str]) -> list[str]:
        """Build a SQL array per distinct label that contains it if any of its keywords match."""
        predicates = defaultdict(set)
        for row in self._inlined:
            values = tuple(row[name] for name in label_cols)
            predicates[values].add(
                f"contains(_text, lower({sql_literal(row[keyword_col])}))"
            )
        label_exprs = []
        for values in sorted(
            predicates, key=lambda values: [value or "" for value in values]
        ):
            fields = ", ".join(
                f"{sql_literal(v)} AS {name}" for name, v in zip(label_cols, values)
            )
            condition = " OR ".join(sorted(predicates[values]))
            label_exprs.append(f"if({condition}, array(struct({fields})), array())")
        return label_exprs

    def _labels_by_text(
        self, lowercased_df: DataFrame, keyword_col: str, label_cols: Sequence[str]
    ) -> DataFrame:
        """Find labels per distinct text by equi-joining on its substrings of each keyword length."""
        keywords = self.table.filter(col(keyword_col).isNotNull()).select(
            lower(keyword_col).alias("piece"), struct(*label_cols).alias("label")
        )
        keyword_lengths = keywords.agg(collect_set(length("piece"))).first()[0]
        texts = (
            lowercased_df.select("_text")
            .distinct()
            .withColumn("digest", sha2("_text", 256))
        )
        substrings_sql = "regexp_extract_all(_text, '(?s)(?=(.{' || n || '}))')"
        matches = (
            texts.withColumn("n", explode(lit(keyword_lengths).cast("array<int>")))
            .filter("n <= length(_text)")
            .selectExpr("digest", f"explode(array_distinct({substrings_sql})) AS piece")
            .join(keywords, "piece")
            .groupBy("digest")
            .agg(sort_array(collect_set("label")).alias("_found"))
        )
        return texts.join(matches, "digest").drop("digest")
