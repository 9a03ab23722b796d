"""Text expressions: config ids, product names and prompt extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatwise.functions.identity import strip_edges

PROMPT_PATH = "$.request.query.parts[0].text"


def resource_id(c: Column) -> Column:
    """Last ``/`` segment of a resource name; empty after a trailing slash."""
    return F.substring_index(c, "/", -1)


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Digits and other characters are kept and end a run, so ``v2x`` becomes
    ``V2X``; Spark's ``initcap`` only starts words after spaces.
    """
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def slug_display_name(raw_id: Column) -> Column:
    """Display name made from an unknown config id: separators to spaces, title-cased."""
    return title_case(F.translate(raw_id, "-_", "  "))


def sku_key(raw_id: Column) -> Column:
    """The form a config id takes when looked up among known SKUs."""
    return strip_edges(F.lower(raw_id))


def prompt_text(payload: Column, path: str = PROMPT_PATH) -> Column:
    """Scalar text at ``path`` of a JSON payload, NULL unless it is a scalar.

    Strings give their decoded text, numbers and booleans their literal; JSON
    null, objects, arrays, missing paths and invalid JSON give NULL.

    A parsed number has lost its spelling (``1.50``, ``1e5``).  Payloads with one
    are parsed again with the numbers under the path's last name put in quotes.
    Inside a string every quote is escaped, so only real members match.
    """
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    member = rf'("{path.rpartition(".")[2]}"\s*:\s*)({number})(?=[\s,}}])'

    def scalar_text(value: Column) -> Column:
        kind = F.schema_of_variant(value)
        scalar = value.isNotNull() & ~kind.startswith("OBJECT") & ~kind.startswith("ARRAY") & (kind != "VOID")
        quoted = F.try_parse_json(F.regexp_replace(payload, member, '$1"$2"'))
        return F.when(scalar & ~kind.isin("STRING", "BOOLEAN"), F.try_variant_get(quoted, path, "string")).when(
            scalar, F.try_variant_get(value, "$", "string")
        )

    # The parsed value is bound once through a one-element transform: a
    # filter on the result is pushed below its projection, and without the
    # binding the payload would be parsed once per reference (about 2.5x
    # slower on the log).
    value = F.try_variant_get(F.try_parse_json(payload), path, "variant")
    return F.transform(F.array(value), scalar_text)[0]
