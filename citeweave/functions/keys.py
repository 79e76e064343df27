"""Deterministic keys derived from natural keys.

Keys are hashes of the natural key, so they do not depend on load order or on
row counters and never collide across entity kinds (the kind is a prefix).

The hashed text encodes each part as `<byte length>:<text>`, or `-` for NULL,
joined with '|'. The encoding is injective (NULL, '' and 'a|b' all differ) and
uses only byte lengths and concatenation, so any SQL engine can reproduce a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of person keys minted for authors without an ORCID; ORCIDs never carry it.
NAMELESS_PREFIX = "anon:"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_part(c) -> Column:
    """'<bytes>:<text>' for a value, '-' for NULL."""
    c = _c(c).cast("string")
    return F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))


def key_hash(*parts) -> Column:
    """SHA-256 (hex) of the injective encoding of the parts."""
    return F.sha2(F.concat_ws("|", *[encode_part(p) for p in parts]), 256)


def person_key(orcid, doi, family_name, given_name) -> Column:
    """The ORCID when present, else a hash of (doi, family name, given name)."""
    return F.coalesce(
        _c(orcid), F.concat(F.lit(NAMELESS_PREFIX), key_hash(doi, family_name, given_name))
    )


def entity_id(kind: str, *parts) -> Column:
    """Internal id '<kind>-<hash of natural key parts>'."""
    return F.concat(F.lit(kind + "-"), key_hash(*parts))
