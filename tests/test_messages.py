"""Message decoding, row projection and dead letters on hand-made landing rows."""

import datetime as dt

from lectern.operators import messages as msg

# Made-up landing rows for the test, shaped like broker frames.
BODIES = [
    ("m1", "element", "MESSAGE", "Shelf update {tagsString=salt;wind, element=+31}"),
    ("m2", "activities", "MESSAGE", "Mark{weight=2.5, userId=8, colour=}"),
    ("m3", "activities", "MESSAGE", "Mark{userId=u8}"),
    ("m4", "element", "MESSAGE", 'E{element=7, name=x, tagsString="a,b"}'),
    ("m5", "activities", "MESSAGE", "A{element=1, element=2}"),
    ("m6", "activities", "MESSAGE", "A{ element = 3 , userId=4}"),
    ("m7", "element", "MESSAGE", "E{name=a}b, tagsString=c}"),
    ("m8", "element", "MESSAGE", "E{element=1, tagsString=sea, storm}"),
    ("m9", "element", "MESSAGE", "E{name=a=b}"),
    ("m10", "element", "MESSAGE", "E{}"),
    ("m11", "element", "MESSAGE", "no braces"),
    ("m12", "element", "ERROR", "E{element=1}"),
    ("m13", "activities", "MESSAGE", "A{element=0012, weight=NaN}"),
    ("m14", "activities", "MESSAGE", "A{element=5, weight=7.5.1}"),
    ("m15", "element", "MESSAGE", "a}b{element=1}"),
    ("m16", "element", "MESSAGE", "a}b{element=1"),
    ("m17", "element", "MESSAGE", "a{element=1"),
]
SCHEMA = "message_id string, queue string, frame string, headers map<string,string>, body string, received_at timestamp"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def landed(spark):
    rows = [(m, q, f, {"timestamp": "1772323200000"}, b, T0) for m, q, f, b in BODIES]
    return spark.createDataFrame(rows, SCHEMA)


def test_decode_reasons(spark):
    d = {r.message_id: r for r in msg.decode_messages(landed(spark)).collect()}
    assert d["m1"].ok and d["m1"].title == "Shelf update "
    assert d["m1"].fields == {"tagsString": "salt;wind", "element": "+31"}
    assert d["m2"].fields == {"weight": "2.5", "userId": "8", "colour": ""}
    assert d["m5"].fields == {"element": "2"}
    assert d["m6"].fields == {"element": "3", "userId": "4"}
    assert d["m7"].fields == {"name": "a"}
    assert [d[m].reason for m in ("m8", "m9", "m10", "m11", "m12")] == [
        "bad_field", "bad_field", "bad_field", "no_braces", "error_frame"
    ]
    assert [d[m].reason for m in ("m15", "m16", "m17")] == ["bad_field", "bad_field", "no_braces"]
    assert d["m8"].fields is None and d["m8"].title is None


def test_rows_and_dead_letters(spark):
    decoded = msg.decode_messages(landed(spark), keep=("body",))
    cats = {r.message_id: (r.id, r.title, r.tags) for r in msg.catalog_rows(decoded).collect()}
    assert cats == {"m1": (31, None, "salt;wind"), "m4": (7, "x", "a,b"), "m7": (None, "a", None)}
    rates = {r.message_id: (r.book_id, r.user_id, r.rating, r.status) for r in msg.rating_rows(decoded).collect()}
    assert rates == {
        "m2": (None, 8, 2.5, None),
        "m5": (2, None, None, None),
        "m6": (3, 4, None, None),
        "m13": (12, None, None, None),
    }
    letters = {r.message_id: r.reason for r in msg.dead_letters(decoded).collect()}
    assert letters == {
        "m3": "bad_value", "m8": "bad_field", "m9": "bad_field", "m10": "bad_field",
        "m11": "no_braces", "m12": "error_frame", "m14": "bad_value",
        "m15": "bad_field", "m16": "bad_field", "m17": "no_braces",
    }


def test_latency(spark):
    rows = [
        ("a", "element", "MESSAGE", {"timestamp": "1772323200000", "redelivered": "true"}, "E{}", T0 + dt.timedelta(minutes=11)),
        ("b", "element", "MESSAGE", {"timestamp": "1772323200000"}, "E{}", T0 + dt.timedelta(minutes=9)),
        ("c", "element", "MESSAGE", {"timestamp": "soon"}, "E{}", T0 + dt.timedelta(minutes=30)),
        ("d", "element", "MESSAGE", {"timestamp": "1772323200000"}, "E{}", None),
    ]
    late = msg.late_messages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.message_id, r.latency_seconds, r.redelivered) for r in late] == [("a", 660.0, True)]


def test_queue_status_sample(spark):
    from lectern.plans.messages import pending_status

    decoded = msg.decode_messages(landed(spark)).where("ok")
    status = {r.queue: r for r in pending_status(decoded, sample=2).collect()}
    assert status["element"].pending == 3 and status["activities"].pending == 6
    assert len(status["element"].oldest) == 2
    empty = {r.queue: r.pending for r in pending_status(decoded.where("queue = 'element'")).collect()}
    assert empty == {"element": 3, "activities": 0}
