"""Identity expressions: who an audit row belongs to and whether it is a human."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, the
# en quad to hair space range, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text after a "/subject/" whose remainder to the end is non-empty and holds
# no line break.  The leftmost such segment wins.
_SUBJECT = r"/subject/([^\n]+)\z"


def strip_edges(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``btrim`` with an explicit character set runs as a plain scan of both
    ends, several times cheaper than a regular expression over every row.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def user_key(c: Column) -> Column:
    """Lower-cased, untrimmed principal: the key seat listings are matched on."""
    return F.lower(c)


def folded_user(c: Column) -> Column:
    """Lower-cased and trimmed principal, used to compare across sources."""
    return strip_edges(F.lower(c))


def subject_email(subject: Column) -> Column:
    """Federated subject capture, NULL when the subject holds none."""
    return F.nullif(F.regexp_extract(subject, _SUBJECT, 1), F.lit(""))


def resolve_principal(email: Column, subject: Column) -> Column:
    """The email when present (an empty one stays empty), else the subject capture.

    The result is lower-cased and stripped, so case and edge white space never
    split one person into two identities.
    """
    return folded_user(F.coalesce(email, subject_email(subject)))


def is_human(principal: Column, suffix: str) -> Column:
    """True for a non-empty principal that is not a service account.

    NULL principals give false.  The suffix test is exact, so callers decide
    whether to fold case first.
    """
    return F.coalesce(principal.isNotNull() & (principal != "") & ~principal.endswith(suffix), F.lit(False))
