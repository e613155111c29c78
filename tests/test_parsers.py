import math
import random
import struct


from tickerlens.functions.columns import parse_float, parse_int
from tests import brute


def _f32(x):
    if x is None or math.isnan(x):
        return x
    return struct.unpack("f", struct.pack("f", x))[0]


def test_number_parsers_follow_the_rules_on_random_text(spark):
    rnd = random.Random(2)
    alphabet = "0123456789.-+eE aNbc"
    texts = {"".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(20000)}
    texts |= {"NaN", " NaN ", "1e400", "-1e400", "3000000000", "2147483647", "-2147483648", "2147483648",
              "12.5", " 7 ", "1.", ".5", "+.5", "-0", "1e5", "3.4028235e38", "3.5e38", "1f", "1d", "0x10", ""}
    texts = sorted(texts)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.i, r.f) for r in df.select("t", parse_int("t").alias("i"), parse_float("t").alias("f")).collect()}
    for t in texts:
        want_i, want_f = brute._int(t), _f32(brute._float(t))
        gi, gf = got[t]
        assert gi == want_i, t
        assert (gf is None and want_f is None) or (gf is not None and want_f is not None and (
            (math.isnan(gf) and math.isnan(want_f)) or gf == want_f)), (t, gf, want_f)
