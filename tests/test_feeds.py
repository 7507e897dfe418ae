"""Feed reading on small hand-made files with the awkward cases of the dialect."""

import datetime as dt
import os
import tempfile

import pytest

# Made-up records for the test: ids, hosts and addresses are invented.
USAGE_FILE = (
    'u1\t2016-07-01 00:00:00\t2016-07-01 00:05:00\thttp://a.test/x\thttp\ta.test\ta.test\t10\t2\r\n'
    '\r\n'
    'u2\t""\t\tNULL\thttp\t"b.test\tq"\t" spaced "\t-5\t\r\n'
    '"u3\r\nline"\t2016-07-01 00:00:00\t2016-07-01 00:05:00\tu\tt\th\ts\t+7\t1\r\n'
    'u4\tshort\r\n'
    'u5\t2016-07-01 00:00:00\t2016-07-01 00:05:00\tu\tt\th\ts\t99999999999999999999\t1\r\n'
    'u6\ta\tb\tc\td\te\tf\t1\t2\textra\r\n'
    'u7\t"say ""hi"""\t\t\t\t\t\t\t'
)
POSITIONS_FILE = "1,2,A,113.5,23.1\n2,1,B,,\n3,1,C,1e5,2\nx,1,D,1,2\n\n4,1,\"E,F\",-0.5,.25"


@pytest.fixture
def feed_dir():
    root = tempfile.mkdtemp(prefix="towerline-feed-test-")
    for feed, body in (("usage", USAGE_FILE), ("cell_positions", POSITIONS_FILE)):
        os.makedirs(f"{root}/{feed}")
        with open(f"{root}/{feed}/part.txt", "w", encoding="utf-8", newline="") as f:
            f.write(body)
    return root


def test_trajectory(spark):
    from towerline.operators.sequence import trajectory
    rows = [("s1", dt.datetime(2016, 7, 1, 9), "B", "1"), ("s1", dt.datetime(2016, 7, 1, 8), "A", "2"),
            ("s2", dt.datetime(2016, 7, 1, 7), "C", "1"), ("s1", None, "D", "1")]
    pings = spark.createDataFrame(rows, "prod_inst_num_first_enc string, start_time timestamp_ntz, "
                                        "base_station string, sector string")
    got = [(r["ping_order"], r["base_station"]) for r in
           trajectory(pings, "s1").orderBy("ping_order").collect()]
    assert got == [(1, "A"), (2, "B")]


LINE_ENDS = {"lf": ("\n", "\n"), "crlf": ("\r\n", "\r\n"), "mixed": ("\n", "\r\n")}
