"""Hashing and encryption helpers built on Spark's own AES and SHA functions.

Two AES schemes are offered:

* ``gcm``: AES-256-GCM under the SHA-256 of the key text - the default for new
  data, authenticated and randomised.
* ``legacy_ecb``: AES-128-ECB with PKCS#7 padding under a 16-byte key folded
  by XOR from the key text's UTF-8 bytes (byte i goes to position i mod 16).
  It reproduces ciphertext stored by older databases. ECB leaks equal blocks
  and the key lives beside the data, so use it only for compatibility.

Salted SHA-1 (and SHA-2) hashes are provided for credential columns; neither
is fit for password storage, where a slow key-derivation function belongs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def gcm_key(key_text: Column | str) -> Column:
    """32-byte key: the SHA-256 of the key text's UTF-8 bytes."""
    return F.unhex(F.sha2(_c(key_text), 256))


def folded_key(key_text: Column | str) -> Column:
    """16-byte key: zeros with byte i of the key's UTF-8 bytes XORed into position i mod 16."""
    kh = F.hex(F.encode(_c(key_text), "UTF-8"))
    n = (F.length(kh) / 2).cast("int")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def byte_at(i: Column) -> Column:
        return F.conv(F.substr(kh, i * 2 + 1, F.lit(2)), 16, 10).cast("int")

    def at_position(pos: int):
        return lambda i: i % 16 == pos

    parts = []
    for pos in range(16):
        folded = F.aggregate(
            F.filter(idx, at_position(pos)),
            F.lit(0),
            lambda acc, i: acc.bitwiseXOR(byte_at(i)),
        )
        parts.append(F.lpad(F.hex(folded), 2, "0"))
    return F.when(_c(key_text).isNull(), F.lit(None).cast("binary")).otherwise(F.unhex(F.concat(*parts)))


def encrypt(plain: Column | str, key_text: Column | str, scheme: str = "gcm") -> Column:
    """Ciphertext of the text's UTF-8 bytes; NULL text or key gives NULL."""
    p = F.encode(_c(plain), "UTF-8")
    if scheme == "gcm":
        return F.aes_encrypt(p, gcm_key(key_text), F.lit("GCM"))
    if scheme == "legacy_ecb":
        return F.aes_encrypt(p, folded_key(key_text), F.lit("ECB"), F.lit("PKCS"))
    raise ValueError(f"unknown scheme {scheme!r}")


def decrypt(cipher: Column | str, key_text: Column | str, scheme: str = "gcm") -> Column:
    """Plain text, or NULL when decryption fails or the bytes are not valid UTF-8."""
    if scheme == "gcm":
        raw = F.try_aes_decrypt(_c(cipher), gcm_key(key_text), F.lit("GCM"))
    elif scheme == "legacy_ecb":
        raw = F.try_aes_decrypt(_c(cipher), folded_key(key_text), F.lit("ECB"), F.lit("PKCS"))
    else:
        raise ValueError(f"unknown scheme {scheme!r}")
    return F.try_validate_utf8(raw.cast("string"))


def salted_hash(secret: Column | str, salt: Column | str, algo: str = "sha1") -> Column:
    """Lowercase hex digest of the secret immediately followed by the salt; NULL if either is NULL."""
    joined = F.concat(_c(secret), _c(salt))
    if algo == "sha1":
        return F.sha1(joined)
    if algo in ("sha256", "sha2"):
        return F.sha2(joined, 256)
    raise ValueError(f"unknown algorithm {algo!r}")


def random_salt() -> Column:
    """32 lowercase hex digits drawn at random (a version-4 UUID without dashes)."""
    return F.replace(F.expr("uuid()"), F.lit("-"), F.lit(""))


def uuid_text(binary: Column | str) -> Column:
    """Lowercase 8-4-4-4-12 dashed text of 16 bytes; NULL for NULL."""
    h = F.lower(F.hex(_c(binary)))
    return F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def uuid_binary(text: Column | str) -> Column:
    """16 bytes from dashed or plain hex UUID text."""
    return F.unhex(F.replace(_c(text), F.lit("-"), F.lit("")))


def token(kind: str, key: Column | str | None = None, seed: str | None = None) -> Column:
    """A per-row token column.

    ``kind`` is ``salt`` (32 lowercase hex digits), ``number10`` / ``number14``
    (a number of up to 10 or 14 digits) or ``key_hex`` (upper-case hex of the
    key's bytes). Without ``seed`` salts and numbers are random; with one they
    derive from the SHA-256 of ``seed:key``, so reruns and tests reproduce them.
    """
    if kind == "key_hex":
        if key is None:
            raise ValueError("key_hex needs a key column")
        return F.hex(_c(key))
    derived = None
    if seed is not None:
        if key is None:
            raise ValueError("a seeded token needs a key column")
        derived = F.sha2(F.concat_ws(":", F.lit(seed), _c(key).cast("string")), 256)
    if kind == "salt":
        return random_salt() if derived is None else F.left(derived, F.lit(32))
    if kind in ("number10", "number14"):
        digits = 10 if kind == "number10" else 14
        limit = 10**digits
        if derived is None:
            return F.floor(F.rand() * F.lit(limit)).cast("long")
        return (F.conv(F.left(derived, F.lit(15)), 16, 10).cast("long") % F.lit(limit)).cast("long")
    raise ValueError(f"unknown token kind {kind!r}")
