"""Sufficient statistics for correlations and linear models: counts, means and centred sums of products.

They are computed in one pass with partial aggregation, so skewed groups add no extra cost,
and they can be pooled later without rescanning the input.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, derive, project
from boxreel.functions.sql import all_finite, literal, quoted, stack_rows
from boxreel.runtime import materialize, create_small_table, write_and_measure

# A variable is treated as fully explained if its residual variance fraction is below this tolerance.
EPSILON = 1e-12


def correlation_sql(sxy: str, sxx: str, syy: str) -> str:
    """Return SQL for Pearson correlation from centred sums: null for a constant, exactly +/-1 if perfect."""
    r = f"try_divide({sxy}, sqrt({sxx}) * sqrt({syy}))"
    return f"IF(abs({r}) > 1 - 1e-14, signum({sxy}), {r})"


def _partition_by_clause(by: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(map(quoted, by))}" if by else ""


@dataclass(frozen=True)
class Moments:
    """One row per group, with its count ``n`` and the moments of ``columns``.

    Methods that take column names return SQL expressions over ``table``.
    """

    table: DataFrame
    columns: tuple[str, ...]
    by: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        **extra_aggs: str,
    ) -> "Moments":
        """Compute moments over the rows in which all ``columns`` are finite numbers.

        Groups with no such rows are retained with ``n`` set to zero. ``extra_aggs`` specifies additional
        SQL aggregates to compute over all rows in the same pass.
        """
        template = cls(df, tuple(columns), tuple(by))
        aliases = {column: f"_value_{i}" for i, column in enumerate(columns)}
        masked_df = derive(
            df,
            **{
                aliases[c]: f"IF({all_finite(columns)}, double({quoted(c)}), NULL)"
                for c in columns
            },
        )
        return replace(
            template,
            table=aggregate(
                masked_df, by, **template._gathering(aliases), **extra_aggs
            ),
        )

    @classmethod
    def while_writing(
        cls,
        write: Callable[[DataFrame], DataFrame],
        df: DataFrame,
        columns: Sequence[str],
    ) -> tuple[DataFrame, "Moments"]:
        """Write ``df`` and return the result of ``write`` with the ungrouped moments, computed in the same pass."""
        template = cls(df, tuple(columns))
        agg_exprs = template._gathering(
            {
                c: f"IF({all_finite(columns)}, double({quoted(c)}), NULL)"
                for c in columns
            }
        )
        written_df, metrics = write_and_measure(write, df, **agg_exprs)
        schema = ", ".join(
            f"{name} {'bigint' if name == 'n' else 'double'}" for name in agg_exprs
        )
        return written_df, replace(
            template,
            table=create_small_table(
                df.sparkSession, [[*map(metrics.get, agg_exprs)]], schema
            ),
        )

    @classmethod
    def weighted(
        cls, df: DataFrame, columns: Sequence[str], weight: str, by: Sequence[str]
    ) -> "Moments":
        """Compute moments of complete rows, using ``weight`` as a frequency weight.

        This uses raw sums, so the columns must already be centred near zero for numerical stability.
        """
        template = cls(df, tuple(columns), tuple(by))
        n = f"sum({weight})"
        weighted_sums = {
            column: f"sum({weight} * {quoted(column)})" for column in columns
        }
        agg_exprs = {"n": n} | {
            template.mean(column): f"try_divide({weighted_sums[column]}, {n})"
            for column in columns
        }
        for a, b in template.pairs:
            raw_sum = f"sum({weight} * {quoted(a)} * {quoted(b)})"
            centred_sum = (
                f"{raw_sum} - try_divide({weighted_sums[a]} * {weighted_sums[b]}, {n})"
            )
            agg_exprs[template.cross(a, b)] = (
                f"IF(abs({centred_sum}) > {EPSILON} * abs({raw_sum}), {centred_sum}, 0D)"
            )
        return replace(template, table=aggregate(df, by, **agg_exprs))

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return list(combinations_with_replacement(self.columns, 2))

    def mean(self, column: str) -> str:
        return f"mean_{self.columns.index(column)}"

    def cross(self, a: str, b: str) -> str:
        """Return the name of the column holding the centred sum of products of ``a`` and ``b``."""
        return "cross_{}_{}".format(
            *sorted((self.columns.index(a), self.columns.index(b)))
        )

    def r(self, a: str, b: str) -> str:
        return correlation_sql(self.cross(a, b), self.cross(a, a), self.cross(b, b))

    def slope(self, y: str, x: str) -> str:
        return f"try_divide({self.cross(x, y)}, {self.cross(x, x)})"

    def line_at(self, y: str, x: str, value: str) -> str:
        """Return SQL for the least-squares prediction of ``y`` when ``x`` equals ``value``."""
        return f"({self.mean(y)} + {self.slope(y, x)} * ({value} - {self.mean(x)}))"

    def intercept(self, y: str, x: str) -> str:
        return self.line_at(y, x, "0")

    def partial_r(self, a: str, b: str, control: str) -> str:
        """Return SQL for the partial correlation of ``a`` and ``b``, controlling for ``control``."""

        def residual_cross_sql(u: str, v: str) -> str:
            return f"({self.cross(u, v)} - {self.slope(u, control)} * {self.cross(v, control)})"

        has_residual_variance = " AND ".join(
            f"{residual_cross_sql(u, u)} > {EPSILON} * {self.cross(u, u)}"
            for u in (a, b)
        )
        # With three points, the residuals have one degree of freedom, so the correlation is +/-1.
        r = f"IF(n = 3, signum({residual_cross_sql(a, b)}), {correlation_sql(residual_cross_sql(a, b), residual_cross_sql(a, a), residual_cross_sql(b, b))})"
        return f"IF(n >= 3 AND {has_residual_variance}, {r}, NULL)"

    def stored(self) -> "Moments":
        """Materialize the moments for reuse."""
        return replace(self, table=materialize(self.table))

    def split(
        self,
        groups: Mapping[tuple, Sequence[str]],
        columns: Sequence[str],
        by: Sequence[str],
    ) -> "Moments":
        """Unpivot one group into several. ``groups`` maps ``by`` values to the source columns for ``columns``."""
        template = Moments(self.table, tuple(columns), tuple(by))
        row_exprs = [
            (*map(literal, labels), *self._figures(source_columns))
            for labels, source_columns in groups.items()
        ]
        aliases = ", ".join([*map(quoted, by), *template._figures(columns)])
        return replace(
            template, table=self.table.selectExpr(stack_rows(row_exprs, aliases))
        )

    def pooled(self, by: Sequence[str]) -> "Moments":
        """Pool the moments that share the same ``by`` values, for example across batches."""
        agg_exprs = self._pooling(lambda agg_name, expr: f"{agg_name}({expr})")
        return Moments(
            aggregate(self._anchored(by), by, **agg_exprs), self.columns, tuple(by)
        )

    def of_other_folds(self, fold: str) -> "Moments":
        """Return out-of-fold moments: for each group, pool the groups that differ from it only in ``fold``."""
        group_columns = [column for column in self.by if column != fold]
        window_prefix = f"{_partition_by_clause(group_columns)} ORDER BY {quoted(fold)} ROWS BETWEEN"

        def aggregate_other_folds(agg_name: str, expr: str) -> str:
            preceding = f"{agg_name}({expr}) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING)"
            following = f"{agg_name}({expr}) OVER ({window_prefix} 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
            merge_templates = {
                "sum": "(nvl({}, 0) + nvl({}, 0))",
                "min": "least({}, {})",
                "max": "greatest({}, {})",
            }
            return merge_templates[agg_name].format(preceding, following)

        return replace(
            self,
            table=project(
                self._anchored(group_columns),
                *self.by,
                **self._pooling(aggregate_other_folds),
            ),
        )

    def _figures(self, columns: Sequence[str]) -> list[str]:
        cross_columns = (
            self.cross(a, b) for a, b in combinations_with_replacement(columns, 2)
        )
        return ["n", *map(self.mean, columns), *cross_columns]

    def _gathering(self, column_exprs: Mapping[str, str]) -> dict[str, str]:
        """Build SQL aggregates for the moments from column expressions that are null in incomplete rows."""
        # Merging partial aggregates introduces rounding error, so detect constants by comparing min and max.
        is_constant = {
            column: f"min({expr}) = max({expr})"
            for column, expr in column_exprs.items()
        }
        agg_exprs = {"n": f"count({column_exprs[self.columns[0]]})"}
        for column, expr in column_exprs.items():
            agg_exprs[self.mean(column)] = (
                f"IF({is_constant[column]}, min({expr}), avg({expr}))"
            )
        for a, b in self.pairs:
            agg_exprs[self.cross(a, b)] = (
                f"IF({is_constant[a]} OR {is_constant[b]}, 0D, regr_sxy({column_exprs[a]}, {column_exprs[b]}))"
            )
        return agg_exprs

    def _anchored(self, by: Sequence[str]) -> DataFrame:
        """Add the largest subgroup's means. Pooling uses offsets from them to avoid catastrophic cancellation."""
        means = map(self.mean, self.columns)
        return derive(
            self.table,
            **{
                f"_anchor_{mean}": f"max_by({mean}, n) OVER ({_partition_by_clause(by)})"
                for mean in means
            },
        )

    def _pooling(self, build_agg: Callable[[str, str], str]) -> dict[str, str]:
        """Build SQL for the pooled moments. ``build_agg`` returns SQL for a sum, min or max across subgroups."""
        n = build_agg("sum", "n")
        agg_exprs = {"n": n}
        offsets = {}
        mean_offsets = {}
        is_constant = {}
        for column in self.columns:
            mean = self.mean(column)
            min_mean = build_agg("min", mean)
            max_mean = build_agg("max", mean)
            offsets[column] = f"({mean} - _anchor_{mean})"
            mean_offsets[column] = (
                f"try_divide({build_agg('sum', f'n * {offsets[column]}')}, {n})"
            )
            is_constant[column] = (
                f"{build_agg('max', self.cross(column, column))} = 0 AND {min_mean} = {max_mean}"
            )
            reference_mean = build_agg("max", f"_anchor_{mean}")
            agg_exprs[mean] = (
                f"IF({is_constant[column]}, {min_mean}, {reference_mean} + {mean_offsets[column]})"
            )
        for a, b in self.pairs:
            shifted_sum = build_agg(
                "sum", f"{self.cross(a, b)} + n * {offsets[a]} * {offsets[b]}"
            )
            centred_sum = f"{shifted_sum} - {n} * {mean_offsets[a]} * {mean_offsets[b]}"
            agg_exprs[self.cross(a, b)] = (
                f"IF({is_constant[a]} OR {is_constant[b]}, 0D, {centred_sum})"
            )
        return agg_exprs
