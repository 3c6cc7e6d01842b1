"""Daily series against reference SQL, and the city rows adding up to the market rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farewise.plans import daily as Dl

from oracle import assert_matches

CASES = [
    (Dl.daily_country_kpis, Dl.DAILY_COUNTRY_KPIS_SQL),
    (Dl.daily_city_kpis, Dl.DAILY_CITY_KPIS_SQL),
    (Dl.daily_area_kpis, Dl.DAILY_AREA_KPIS_SQL),
    (Dl.daily_digest, Dl.DAILY_DIGEST_SQL),
]


@pytest.mark.parametrize("func,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, func, sql):
    location = request.getfixturevalue(which)
    assert assert_matches(func(spark, location), location, sql) > 0


def test_cities_add_up_to_country(spark, sf001):
    country = Dl.daily_country_kpis(spark, sf001)
    city = Dl.daily_city_kpis(spark, sf001)
    cols = [c for c in city.columns if c.endswith("_rides") or c == "ride_count"]
    summed = city.groupBy("createddate", "country").agg(*[F.sum(c).alias(c) for c in cols])
    a = sorted(tuple(r) for r in summed.select("createddate", "country", *cols).collect())
    b = sorted(tuple(r) for r in country.select("createddate", "country", *cols).collect())
    assert a == b and len(a) > 0
