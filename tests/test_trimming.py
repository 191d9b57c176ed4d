"""Test that trimming with range filters on the label keeps the rows in the selected quartiles."""

import re
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit

from doorstep.operators.cleaning import clean_extract
from doorstep.operators.quantiles import (
    QUARTILE_NAMES,
    Quartiles,
    in_quartiles,
    assign_quartile,
)
from tests.building import labelled


@pytest.mark.parametrize(
    "cuts",
    [Quartiles(2.0, 4.5, 7.0), Quartiles(3.0, 3.0, 5.0), Quartiles(4.0, 4.0, 4.0)],
)
def test_range_filters_match_quartile_assignment(spark, cuts):
    value = col("id")
    quartile_subsets = [
        subset for size in range(5) for subset in combinations(QUARTILE_NAMES, size)
    ]
    range_filters = array(
        *(in_quartiles(value, cuts, subset) for subset in quartile_subsets)
    )
    for quartile, matches in (
        spark.range(9)
        .select(assign_quartile(value, *map(lit, cuts)), range_filters)
        .collect()
    ):
        assert matches == [quartile in subset for subset in quartile_subsets]


def test_trim_filter_is_pushed_down_to_scan(spark, capsys):
    clean_extract(
        labelled(spark, [("a", 0, 16, minutes) for minutes in range(1, 10)])
    ).trimmed.explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThan\(service_minutes,3\.0\)", capsys.readouterr().out
    )
