"""Text rules and the protection helpers on small hand-made values."""

from pyspark.sql import functions as F

from ticketlens.functions.crypto import decrypt, encrypt, folded_key, salted_hash, uuid_binary, uuid_text
from ticketlens.functions.text import dir_of, domain_part, is_sentinel, normalize_clock


def test_normalize_clock(spark):
    cases = {
        "3:24 P.M.": "3:24 PM",
        "3:43 p,m.": "3:43 PM",
        "10:45 00 A.M.": "10:45 00 AM",
        "8:56       p.m.": "8:56 PM",
        "9:05am": "9:05 AM",
        "6:46": None,
        "None": None,
        "": None,
        "   ": None,
        "spam": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.n for r in df.select("v", normalize_clock("v").alias("n")).collect()}
    assert got == cases


def test_sentinels(spark):
    df = spark.createDataFrame([("None",), ("NONE",), ("",), ("  \t",), (" x ",), ("nonesuch",)], "v string")
    got = {r.v: r.s for r in df.select("v", is_sentinel("v").alias("s")).collect()}
    assert got == {"None": True, "NONE": True, "": True, "  \t": True, " x ": False, "nonesuch": False}


def test_dir_of_and_domain(spark):
    df = spark.createDataFrame([("C:/a/b.txt", "x@y@Mail.Example"), ("C:", "plain"), ("Ü:/ä/ö", None)], "p string, e string")
    got = [(r.d, r.m) for r in df.select(dir_of("p").alias("d"), domain_part("e").alias("m")).collect()]
    assert got == [("C:/a", "@y@Mail.Example"), ("C:", ""), ("Ü:/ä", None)]


def test_aes_known_answer_with_folded_key(spark):
    key_text = bytes(range(16)).decode("utf-8")
    df = spark.createDataFrame([(key_text,)], "k string").select(
        F.hex(F.aes_encrypt(F.unhex(F.lit("00112233445566778899aabbccddeeff")), folded_key("k"), F.lit("ECB"), F.lit("PKCS"))).alias("c"),
        F.hex(folded_key("k")).alias("fk"),
    )
    row = df.first()
    assert row.fk == "000102030405060708090A0B0C0D0E0F"
    assert row.c[:32].lower() == "69c4e0d86a7b0430d8cdb78070b4c55a"


def _fold(key: str) -> bytes:
    out = bytearray(16)
    for i, b in enumerate(key.encode("utf-8")):
        out[i % 16] ^= b
    return bytes(out)


def test_key_folding_matches_bytewise_xor(spark):
    keys = ["", "short", "exactly16bytes!!", "a much longer confirmation key ÄÖÜ 123456789"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: bytes(r.f) for r in df.select("k", folded_key("k").alias("f")).collect()}
    assert got == {k: _fold(k) for k in keys}


def test_encrypt_round_trip_and_failures(spark):
    # Made-up contact values and keys for the test.
    rows = [("ana@mail.example", "9D9BEA421F"), ("Zoë Ünal", "Ünal & Co"), (None, "K"), ("x", None)]
    df = spark.createDataFrame(rows, "v string, k string")
    for scheme in ("gcm", "legacy_ecb"):
        enc = df.select("v", "k", encrypt("v", "k", scheme).alias("c"))
        back = enc.select(
            "v", "k", decrypt("c", "k", scheme).alias("p"), decrypt("c", F.lit("wrong key"), scheme).alias("w")
        )
        for r in back.collect():
            assert r.p == (r.v if r.k is not None else None)
            assert r.w is None or r.w != r.v
    assert all(r.c is None for r in df.select(encrypt("v", "k").alias("c")).where("v IS NULL OR k IS NULL").collect())


def test_sha1_and_uuid_forms(spark):
    df = spark.createDataFrame([("ab", "c", "81d41de44a2d554f347541fb63913ca1")], "a string, b string, u string")
    r = df.select(
        salted_hash("a", "b").alias("h"),
        uuid_text(uuid_binary("u")).alias("t"),
        F.hex(uuid_binary(uuid_text(uuid_binary("u")))).alias("bb"),
    ).first()
    assert r.h == "a9993e364706816aba3e25717850c26c9cd0d89d"
    assert r.t == "81d41de4-4a2d-554f-3475-41fb63913ca1"
    assert r.bb.lower() == "81d41de44a2d554f347541fb63913ca1"


def test_tokens(spark):
    from ticketlens.functions.crypto import token

    df = spark.range(0, 200).select(F.col("id").cast("string").alias("k"))
    seeded = df.select(
        "k", token("salt", "k", seed="s1").alias("s"), token("number10", "k", seed="s1").alias("n"),
        token("number14", "k").alias("r"), token("key_hex", "k").alias("h"),
    ).collect()
    again = {r.k: (r.s, r.n) for r in df.select("k", token("salt", "k", seed="s1").alias("s"), token("number10", "k", seed="s1").alias("n")).collect()}
    assert all(again[r.k] == (r.s, r.n) for r in seeded)
    assert len({r.s for r in seeded}) == 200 and all(len(r.s) == 32 for r in seeded)
    assert all(0 <= r.n < 10**10 and 0 <= r.r < 10**14 for r in seeded)
    assert all(r.h == r.k.encode().hex().upper() for r in seeded)
