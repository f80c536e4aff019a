"""Panel columns that follow from others: weekly means and rates per head."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.schema import DEFAULT_SPEC, PanelSpec

#: Smoothed column: the count it is the mean of.
SMOOTHED = {
    "new_cases_smoothed": "new_cases",
    "new_deaths_smoothed": "new_deaths",
    "new_vaccinations_smoothed": "new_vaccinations",
}
#: Rate per head: the column it is taken from and the number of people it is given for.
RATES = {
    "new_cases_per_million": ("new_cases", 1_000_000),
    "total_vaccinations_per_hundred": ("total_vaccinations", 100),
}


def recompute_derived(keyed: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``keyed`` with every derived column computed anew from the columns it depends on.

    Smoothed columns are means over a location's row and the six rows before it. Rates use the
    location's largest population and are 0 where that isn't above 0.
    """
    series = Window.partitionBy(spec.entity)
    week = series.orderBy(spec.time).rowsBetween(-6, 0)
    people = F.max("population").over(series)
    new = {name: F.avg(count).over(week) for name, count in SMOOTHED.items()}
    new |= {name: F.when(people > 0, F.col(c) / people * per).otherwise(0.0) for name, (c, per) in RATES.items()}
    return keyed.select([new[c].alias(c) if c in new else F.col(c) for c in keyed.columns])
