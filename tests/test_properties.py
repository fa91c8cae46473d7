"""Property tests: encoding round trips and CSV field splitting on generated text."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickpulse.functions import csv_field_split
from clickpulse.plans import publish as pub

EVENT_SCHEMA = ("adjustedTimestamp BIGINT, referrer STRING, action STRING, prevPage STRING, "
                "visitor STRING, page STRING, product STRING")

text = st.one_of(st.none(), st.text(st.characters(blacklist_categories=["Cs"]), max_size=40))
events = st.lists(st.tuples(st.integers(-2**62, 2**62), text, text, text, text, text, text),
                  min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=events)
def test_encode_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    back = pub.decode_published(pub.to_messages(df)).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


field = st.text(st.characters(blacklist_categories=["Cs"], blacklist_characters="\r\n"), max_size=20)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.tuples(field, field), min_size=1, max_size=60))
def test_csv_split_matches_python_csv(spark, pairs):
    lines = []
    for brand, name in pairs:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow([brand, name])
        lines.append(out.getvalue())
    df = spark.createDataFrame([(line,) for line in lines], "line STRING")
    brand, name = csv_field_split("line")
    got = [tuple(r) for r in df.select(brand, name).collect()]
    expected = []
    for line in lines:
        parsed = next(csv.reader([line]))
        expected.append((parsed[0], parsed[1]))
    assert got == expected
