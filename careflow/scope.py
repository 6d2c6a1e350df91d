"""The state, year and months processed by one run of the medallion pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.errors import ConfigurationError

# Official two-digit codes of the Brazilian states.
STATE_CODES = {
    "RO": "11",
    "AC": "12",
    "AM": "13",
    "RR": "14",
    "PA": "15",
    "AP": "16",
    "TO": "17",
    "MA": "21",
    "PI": "22",
    "CE": "23",
    "RN": "24",
    "PB": "25",
    "PE": "26",
    "AL": "27",
    "SE": "28",
    "BA": "29",
    "MG": "31",
    "ES": "32",
    "RJ": "33",
    "SP": "35",
    "PR": "41",
    "SC": "42",
    "RS": "43",
    "MS": "50",
    "MT": "51",
    "GO": "52",
    "DF": "53",
}

# A monthly admission file is named after its state, two-digit year and month.
MONTHLY_FILE_NAME = "RD%s%02d%02d.parquet"


@dataclass(frozen=True)
class Scope:
    """One state and selected months of one year. ``state_code`` defaults to the official code."""

    state: str = "SP"
    year: int = 2024
    months: tuple[int, ...] = (2, 6, 8, 12)
    state_code: str = ""

    def __post_init__(self) -> None:
        months = tuple(sorted(set(self.months)))
        if not months or months[0] < 1 or months[-1] > 12:
            raise ConfigurationError(
                f"months must be between 1 and 12, got {self.months}"
            )
        if not 1000 <= self.year <= 9999:
            raise ConfigurationError(f"year must have four digits, got {self.year}")
        if not self.state_code and self.state not in STATE_CODES:
            raise ConfigurationError(
                f"unknown state {self.state!r}: give its state_code"
            )
        object.__setattr__(self, "months", months)
        object.__setattr__(
            self, "state_code", self.state_code or STATE_CODES[self.state]
        )

    def __str__(self) -> str:
        return f"{self.state} ({self.state_code}) {self.year}, months {', '.join(self.month_texts)}"

    @property
    def month_texts(self) -> list[str]:
        """The months as the zero-padded strings used in admission records, such as ``02``."""
        return [f"{month:02d}" for month in self.months]

    @property
    def periods(self) -> list[int]:
        """The months as the ``yyyyMM`` integers used in bed reports, such as ``202402``."""
        return [self.year * 100 + month for month in self.months]

    @property
    def file_names(self) -> list[str]:
        """The names of the monthly admission files, such as ``RDSP2402.parquet``."""
        return [
            MONTHLY_FILE_NAME % (self.state, self.year % 100, month)
            for month in self.months
        ]

    def covers_admission(self) -> Column:
        """Return a filter for in-scope raw admissions that supports Parquet predicate pushdown."""
        return (
            F.col("uf_zi").startswith(self.state_code)
            & (F.col("ano_cmpt") == str(self.year))
            & F.col("mes_cmpt").isin(self.month_texts)
        )

    def covers_bed_report(self) -> Column:
        """Return a filter for in-scope bed reports."""
        return (F.col("uf") == self.state) & F.col("comp").isin(self.periods)

    def covers_page(self) -> Column:
        """Return a filter for in-scope registry pages, which have a state but no period."""
        return F.col("codigo_uf") == int(self.state_code)


DEFAULT_SCOPE = Scope()
