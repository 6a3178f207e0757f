"""Two-proportion statistics computed from sample sizes and success counts. Undefined statistics are null."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Sample:
    """The columns that hold a sample's size and its number of successes."""

    size_column: str
    successes_column: str

    @property
    def size(self) -> Column:
        return F.col(self.size_column)

    @property
    def successes(self) -> Column:
        return F.col(self.successes_column)

    @property
    def rate(self) -> Column:
        return F.try_divide(self.successes, self.size)

    @property
    def variance(self) -> Column:
        """The estimated variance of the rate."""
        return F.try_divide(self.rate * (1.0 - self.rate), self.size)


@dataclass(frozen=True)
class ProportionComparison:
    """Comparison of a sample with a baseline. Positive differences mean the sample's rate is higher."""

    sample: Sample
    baseline: Sample

    @property
    def size(self) -> Column:
        return self.sample.size + self.baseline.size

    @property
    def smaller_size(self) -> Column:
        return F.least(self.sample.size, self.baseline.size)

    @property
    def difference(self) -> Column:
        return self.sample.rate - self.baseline.rate

    @property
    def difference_pp(self) -> Column:
        return self.difference * 100.0

    @property
    def relative_pct(self) -> Column:
        """The difference as a percentage of the baseline's rate."""
        return F.try_divide(self.difference, self.baseline.rate) * 100.0

    @property
    def variance(self) -> Column:
        """The unpooled variance of the difference, used for confidence intervals."""
        return self.baseline.variance + self.sample.variance

    def half_width_pp(self, z_crit: float) -> Column:
        """Return the half-width of the Wald interval, in percentage points."""
        return F.sqrt(self.variance) * z_crit * 100.0

    @property
    def pooled_error(self) -> Column:
        """The pooled standard error of the difference, used to test the null hypothesis of equal rates."""
        pooled_rate = F.try_divide(
            self.sample.successes + self.baseline.successes, self.size
        )
        inverse_sizes = F.try_divide(F.lit(1.0), self.sample.size) + F.try_divide(
            F.lit(1.0), self.baseline.size
        )
        return F.sqrt(pooled_rate * (1.0 - pooled_rate) * inverse_sizes)

    @property
    def z_stat(self) -> Column:
        return F.try_divide(self.difference, self.pooled_error)

    @property
    def size_chi2(self) -> Column:
        """The chi-square statistic for sample ratio mismatch against an even split."""
        size_diff = (self.sample.size - self.baseline.size).cast("double")
        return F.try_divide(size_diff * size_diff, self.size)
