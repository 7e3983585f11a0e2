"""Brute-force reference implementations of the library's distributed algorithms."""

import math
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from boxreel.schemas import FEEDS
from tests.support import read_pandas


def flush_to_zero(p: float) -> float:
    return p if p >= 1e-300 else 0.0


def t_two_sided(t: float, df: int) -> float:
    """Compute the two-sided p-value by integrating the t density, substituting t = sqrt(df) / tan(angle)."""
    nodes, weights = np.polynomial.legendre.leggauss(400)
    upper_limit = math.atan2(math.sqrt(df), abs(t))
    area = upper_limit / 2 * weights @ np.sin(upper_limit * (nodes + 1) / 2) ** (df - 1)
    return flush_to_zero(
        2
        * area
        * math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2))
        / math.sqrt(math.pi)
    )


def t_critical(df: int) -> float:
    low, high = 1.9, 13.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided(middle, df) > 0.05 else (low, middle)
    return low


def correlation_p(r: float, df: int) -> float:
    return t_two_sided(r * math.sqrt(df / (1 - r * r)), df)


def omnibus(values) -> float:
    """Compute the omnibus normality statistic of D'Agostino, Belanger and D'Agostino (1990)."""
    n = len(values)
    standardized = (values - values.mean()) / values.std()
    y = np.mean(standardized**3) * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (beta - 1)) - 1
    z_skew = math.asinh(y * math.sqrt((w_squared - 1) / 2)) / math.sqrt(
        math.log(w_squared) / 2
    )
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (np.mean(standardized**4) - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.sqrt(1 + 4 / sqrt_beta1**2))
    z_kurtosis = (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) / math.sqrt(2 / (9 * a))
    return z_skew**2 + z_kurtosis**2


def pearson(x, y) -> float:
    return float(np.corrcoef(x, y)[0, 1])


@dataclass
class Ols:
    y: np.ndarray
    design: np.ndarray

    @classmethod
    def of(cls, y, *predictors) -> "Ols":
        return cls(
            np.asarray(y, float),
            np.column_stack([np.ones(len(y)), *predictors]).astype(float),
        )

    @cached_property
    def beta(self) -> np.ndarray:
        return np.linalg.lstsq(self.design, self.y)[0]

    @property
    def residuals(self) -> np.ndarray:
        return self.y - self.design @ self.beta

    @property
    def df(self) -> int:
        return len(self.y) - len(self.beta)

    @property
    def sse(self) -> float:
        return self.residuals @ self.residuals

    @property
    def errors(self) -> np.ndarray:
        return np.sqrt(
            self.sse / self.df * np.square(np.linalg.pinv(self.design)).sum(axis=1)
        )

    @property
    def r_squared(self) -> float:
        return 1 - self.sse / (len(self.y) * self.y.var())

    def p(self, term: int) -> float:
        return t_two_sided(self.beta[term] / self.errors[term], self.df)


def partial_r(x, y, z) -> float:
    return (
        pearson(Ols.of(x, z).residuals, Ols.of(y, z).residuals)
        if len(x) >= 3
        else math.nan
    )


def parse_csv_records(text: str, escape: str) -> list[list[str | None] | None]:
    """Parse CSV text one character at a time. A record with an unterminated quote is returned as None."""
    records, fields, field, in_quotes, i = [], [], None, False, 0
    while i < len(text):
        char, next_char = text[i], text[i + 1 : i + 2]
        if in_quotes and char == escape and next_char in ('"', escape):
            field, i = field + next_char, i + 1
        elif char == '"':
            field, in_quotes = field or "", not in_quotes
        elif not in_quotes and char == ",":
            fields, field = [*fields, field], None
        elif not in_quotes and char == "\n":
            records, fields, field = [*records, [*fields, field]], [], None
        elif in_quotes or char + next_char != "\r\n":
            field = (field or "") + char
        i += 1
    return [
        record
        for record in [*records, None if in_quotes else [*fields, field]]
        if record != [None]
    ]


def reference_staged_records(data_dir: str) -> list[tuple]:
    feeds = {feed.name: feed for feed in FEEDS}
    return [
        (name, feed, record)
        for name, feed, text in read_pandas(data_dir, "csv_exports").itertuples(
            index=False
        )
        if feed in feeds
        for record in parse_csv_records(text, feeds[feed].dialect.escape)[
            feeds[feed].dialect.header :
        ]
        if record and len(record) == len(feeds[feed].columns)
    ]


def normalize_title(title: str) -> str:
    return "".join(filter(str.isalnum, unicodedata.normalize("NFD", title).lower()))


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]
