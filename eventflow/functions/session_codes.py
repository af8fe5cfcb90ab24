"""Checks and conversions for raw login/logout log fields.

Log lines carry three text fields: an event code, epoch seconds and an account. Codes
0 login, 1 logout, 2 abnormal logout, 3 pause, 4 idle and 7 resume drive the online-time
fold; other codes are ignored. Codes are compared as exact text, so ``' 0'`` or ``'00'``
never count as a login, and only one byte-order mark at the start of a file is removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event codes that take part in the online-time fold, as they are written in the log.
SESSION_CODES = ("0", "1", "2", "3", "4", "7")

BOM = "\ufeff"
# Epoch seconds: an optional minus sign, then 1 to 18 ASCII digits, nothing else.
EPOCH_SECONDS_PATTERN = r"\A-?[0-9]{1,18}\z"
# A code that is exactly one ASCII digit.
ONE_DIGIT_PATTERN = r"\A[0-9]\z"


def strip_bom(code: Column) -> Column:
    """The code text with one leading U+FEFF removed (the mark a file's first line may keep)."""
    return F.when(code.startswith(BOM), F.substring(code, 2, 1 << 30)).otherwise(code)


def is_session_code(code: Column, codes: tuple[str, ...] = SESSION_CODES) -> Column:
    """True when the code, after the byte-order mark, is exactly one of ``codes``; null never."""
    return F.coalesce(strip_bom(code).isin(*codes), F.lit(False))


def is_epoch_seconds(ts: Column) -> Column:
    """True when ``ts`` is an optional '-' and 1 to 18 ASCII digits (no spaces, '+', '.', 'e').

    Text that a number of that length is written as needs no pattern, which takes far longer to match.
    """
    number = ts.try_cast("bigint")
    plain = (number.cast("string") == ts) & number.between(1 - 10**18, 10**18 - 1)
    return F.coalesce(plain | ts.rlike(EPOCH_SECONDS_PATTERN), F.lit(False))


def code_int(code: Column) -> Column:
    """The code as INT; only call on rows that passed ``is_session_code``."""
    return strip_bom(code).cast("int")


def ts_long(ts: Column) -> Column:
    """Epoch seconds as BIGINT; only call on rows that passed ``is_epoch_seconds``."""
    return ts.cast("bigint")


def validation_outcome(code: Column, ts: Column, account: Column) -> Column:
    """First failing check of a raw line, or 'ok'.

    Order: 'null_account', then 'bad_code' (null, or not exactly one ASCII digit after the
    byte-order mark), then 'bad_ts' (null or not valid epoch seconds). Codes 5, 6, 8 and 9
    pass: they are ignored later, not bad.
    """
    good_code = F.coalesce(strip_bom(code).rlike(ONE_DIGIT_PATTERN), F.lit(False))
    return (
        F.when(account.isNull(), F.lit("null_account"))
        .when(~good_code, F.lit("bad_code"))
        .when(~is_epoch_seconds(ts), F.lit("bad_ts"))
        .otherwise(F.lit("ok"))
    )
