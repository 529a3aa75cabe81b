import pytest
from pyspark.sql import functions as F

from trafficlens.functions.address import (
    abbreviate_directions,
    abbreviate_street_types,
    add_ordinal,
    parse_address,
    with_standardized,
)
from trafficlens.plans import archive

# input | house | street_name | street_type | suite_type | suite_num | other | standardised street
CASES = """3120 De la Cruz Boulevard|3120|De la Cruz|Boulevard||||De la Cruz Blvd
100 South Street|100|South|Street||||South St
123 Main|123|Main|||||Main
221B Baker Street|221B|Baker|Street||||Baker St
10 Downing St|10|Downing|St||||Downing St
1600 Pennsylvania Ave|1600|Pennsylvania|Ave||||Pennsylvania Ave
33 1/2 W 42nd St.|33 1/2|W 42nd|St||||W 42nd St
454 N 38 1/2|454|N 38 1/2|||||N 38 1/2
21A Deer Run Drive|21A|Deer Run|Drive||||Deer Run Dr
256K Memory Lane|256K|Memory|Lane||||Memory Ln
12-1/2 Lincoln|12-1/2|Lincoln|||||Lincoln
23N W Loop South|23N|W|Loop|||South|W Lp
23 N W Loop South|23|N W|Loop|||South|N W Lp
25 Main St|25|Main|St||||Main St
2500 14th St|2500|14th|St||||14th St
12 Bennet Pkwy|12|Bennet|Pkwy||||Bennet Pkwy
Pearl St||Pearl|St||||Pearl St
Bennet Rd and Main St||Bennet|St|||and Main|Bennet St
19th St||19th|St||||19th St
1500 Deer Creek Lane|1500|Deer Creek|Lane||||Deer Creek Ln
2081 N Webb Rd|2081|N Webb|Rd||||N Webb Rd
2081 N. Webb Rd|2081|N Webb|Rd||||N Webb Rd
1515 West 22nd Street|1515|West 22nd|Street||||W 22nd St
2029 Stierlin Court|2029|Stierlin|Court||||Stierlin Ct
P.O. Box 33170||P.O Box 33170|||||P.O Box 33170
The Landmark @ One Market, Suite 200||The Landmark @ One Market||Suite|200||The Landmark @ One Market
One Market, Suite 200|1|Market||Suite|200||Market
One Market|1|Market|||||Market
One Union Square|1|Union|Square||||Union Sq
One Union Square, Apt 22-C|1|Union|Square|Apt|22-C||Union Sq
186 Avenue A|186|Avenue A|||||Avenue A
10 Avenue of America|10|Avenue of America|||||Avenue of America
25 West St|25|West|St||||West St"""


def test_parse_and_standardize_golden(spark):
    rows = [line.split("|") for line in CASES.splitlines()]
    df = spark.createDataFrame([(r[0],) for r in rows], "addr string")
    parsed = df.select("addr", parse_address(F.col("addr")).alias("a")).select("addr", "a.*")
    out = {r.addr: r for r in with_standardized(parsed, "street_full").collect()}
    for r in rows:
        got = out[r[0]]
        expected = [x or None for x in r[1:]]
        actual = [got.house, got.street_name, got.street_type, got.suite_type, got.suite_num, got.other, got.standardized]
        assert actual == expected, r[0]


def test_whole_post(spark):
    post = ("Disabled truck in Queens OnTheB q e on I 278 WB at Broadway stop and go traffic back to "
            "Northern Blvd delay of 2 mins traffic")
    df = spark.createDataFrame([(post,), ("",), (None,)], "t string")
    got = df.select(parse_address(F.col("t")).alias("a")).collect()
    a = got[0].a
    assert a.house is None and a.street_type == "Blvd" and a.other == "delay of 2 mins traffic"
    assert a.street_name.startswith("Disabled") and a.street_name.endswith("Northern")
    assert all(v is None for v in got[1].a) and all(v is None for v in got[2].a)


def test_skip_house(spark):
    df = spark.createDataFrame([("100 South Street",), ("One Market",)], "t string")
    got = df.select(parse_address(F.col("t"), skip_house=True).alias("a")).collect()
    assert got[0].a.house is None and got[0].a.street_name == "100 South" and got[0].a.street_type == "Street"
    assert got[1].a.house is None and got[1].a.street_name == "One Market"


def test_single_steps(spark):
    rows = [
        ("West 23 Street", "West 23rd Street", "W 23 Street", "West 23 St"),
        ("West 23rd Street", "West 23rd Street", "W 23rd Street", "West 23rd St"),
        ("112 St.", "112th St", "112 St.", "112 St."),
        ("13 Street", "13th Street", "13 Street", "13 St"),
        ("5 Avenue north", "5 Avenue north", "5 Avenue north", "5 Avenue north"),
        ("Main st.", "Main st.", "Main st.", "Main st."),
        ("STREET.", "STREET.", "STREET.", "St"),
        ("West 11 Ave", "West 11th Ave", "W 11 Ave", "West 11 Ave"),
        ("x 2 ST", "x 2nd ST", "x 2 ST", "x 2 ST"),
        ("South Street", "South Street", "South Street", "South St"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = df.select(
        add_ordinal(F.col("s")).alias("o"),
        abbreviate_directions(F.col("s")).alias("d"),
        abbreviate_street_types(F.col("s")).alias("t"),
        abbreviate_street_types(F.col("s"), all_tokens=True).alias("ta"),
    ).collect()
    assert [(r.o, r.d, r.t) for r in got] == [r[1:] for r in rows]
    df2 = spark.createDataFrame([("Avenue of America",)], "s string")
    assert df2.select(abbreviate_street_types(F.col("s"), all_tokens=True).alias("x")).first().x == "Ave of America"


def test_standardize_is_idempotent(spark, small_dir):
    from trafficlens.plans.archive import standardize_street_names

    std = standardize_street_names(spark, small_dir).select("status_id", "standardized")
    again = with_standardized(std, "standardized", prefix="re_")
    assert again.filter(F.col("re_standardized") != F.col("standardized")).count() == 0


PARSING = [
    "standardize_street_names",
    "abbreviate_street_types",
    "ordinal_street_numbers",
    "geocode_posts",
    "geocode_ambiguous_keys",
    "gazetteer_coverage",
]


PARSING = [
    "standardize_street_names",
    "abbreviate_street_types",
]


PARSING = [
    "standardize_street_names",
    "abbreviate_street_types",
    "geocode_ambiguous_keys",
]


PARSING = [
    "standardize_street_names",
    "abbreviate_street_types",
    "geocode_ambiguous_keys",
    "ordinal_street_numbers",
]


PARSING = [
    "standardize_street_names",
    "abbreviate_street_types",
    "geocode_ambiguous_keys",
    "ordinal_street_numbers",
    "geocode_posts",
]


PARSING = [
    "standardize_street_names",
    "abbreviate_street_types",
    "geocode_ambiguous_keys",
    "ordinal_street_numbers",
    "geocode_posts",
    "gazetteer_coverage",
]


def parses(df) -> int:
    """How often the plan of a query parses each text."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("[parse(")


@pytest.mark.parametrize("name", PARSING)
def test_a_filter_on_a_part_does_not_repeat_the_parse(spark, small_dir, name):
    assert parses(getattr(archive, name)(spark, small_dir)) == 1
