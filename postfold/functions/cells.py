"""Column expressions that read the listing's display text.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
with no Python on the executors. A cell that cannot be read becomes null; the operators pair
each of these with a test for "a value was there but could not be read" to fill rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postfold.schema import LISTING_COLUMNS

# The placeholder the listing shows for "no value": EN DASH, U+2013.
EN_DASH = "–"

# Money suffixes and their multipliers (lower-cased ASCII letters of the cell).
MONEY_SUFFIXES = {"": 1, "k": 1_000, "m": 1_000_000}

_EXACT = "decimal(38,18)"


def null_placeholder(cell: Column) -> Column:
    """An empty cell or a lone en dash becomes null; anything else is kept as it is."""
    return F.when((cell == F.lit("")) | (cell == F.lit(EN_DASH)), F.lit(None).cast("string")).otherwise(cell)


def _number_text(cell: Column) -> Column:
    return F.regexp_replace(cell, r"[^0-9.\-]", "")


def money(cell: Column) -> Column:
    """'£1,234' -> 1234, '-£12.5k' -> -12500, '£8.2m' -> 8200000, truncated toward zero.

    The digits, '.' and '-' form an exact decimal; the ASCII letters, lower-cased, are the
    suffix. An unknown suffix or an unreadable number gives null.
    """
    # no suffix shifts the point by more than six places, so later digits can't reach the whole pounds
    number = F.regexp_replace(_number_text(cell), r"(\.[0-9]{6})[0-9]+", "$1").try_cast("decimal(30,6)")
    suffix = F.lower(F.regexp_replace(cell, "[^A-Za-z]", ""))
    factor = None
    for text, mult in MONEY_SUFFIXES.items():
        lit = F.lit(mult).cast("decimal(7,0)")
        factor = F.when(suffix == text, lit) if factor is None else factor.when(suffix == text, lit)
    return F.try_multiply(number, factor).try_cast("bigint")


def display_date(cell: Column) -> Column:
    """'5 Mar 2020', '05 mar 2020' and '5  Mar 2020' -> 2020-03-05; anything else null."""
    text = F.trim(F.regexp_replace(cell, " +", " "))
    shaped = text.rlike("^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$")
    return F.when(shaped, F.try_to_date(F.initcap(F.lower(text)), "d MMM yyyy"))


def percentage(cell: Column) -> Column:
    """'12.5%' -> 0.125, '+1,250.75%' -> 12.5075: exact decimal / 100, half-even to 4 places."""
    number = _number_text(cell).try_cast(_EXACT)
    return F.bround(number / F.lit(100).cast("decimal(3,0)"), 4).cast("double")


def address_postcode(address: Column) -> Column:
    """The last two space-separated words of an address, joined by '-' in upper case."""
    tokens = F.split(F.trim(address), " +")
    n = F.size(tokens)
    return F.when(
        n >= 2, F.upper(F.concat(F.get(tokens, n - 2), F.lit("-"), F.get(tokens, n - 1)))
    )


def address_token_count(address: Column) -> Column:
    return F.size(F.split(F.trim(address), " +"))


def split_name(company_cell: Column) -> Column:
    """The Company cell up to its first double space (the whole cell when there is none)."""
    pos = F.instr(company_cell, "  ")
    return F.when(pos > 0, company_cell.substr(F.lit(1), pos - 1)).otherwise(company_cell)


def split_address(company_cell: Column, address_cell: Column) -> Column:
    """Everything after the Company cell's first double space, else the Address cell."""
    pos = F.instr(company_cell, "  ")
    return F.when(pos > 0, company_cell.substr(pos + 2, F.lit(1 << 30))).otherwise(address_cell)


def header_column(header: Column) -> Column:
    """Map a display header to its stored column name, or null when there is none.

    Lower-case, 'acc.' -> 'accounts', 'liab.' -> 'liabilities', '%' -> 'perc', drop '.',
    join the words with '_': 'Reg. No.' -> reg_no, 'Current Liab. %' -> current_liabilities_perc.
    """
    x = F.lower(header)
    x = F.replace(x, F.lit("acc."), F.lit("accounts"))
    x = F.replace(x, F.lit("liab."), F.lit("liabilities"))
    x = F.replace(x, F.lit("%"), F.lit("perc"))
    x = F.replace(x, F.lit("."), F.lit(""))
    x = F.regexp_replace(F.trim(F.regexp_replace(x, r"\s+", " ")), " ", "_")
    return F.when(x.isin(*LISTING_COLUMNS), x)


def advertised_count(text: Column) -> Column:
    """'1,234 Companies' -> 1234: trim, cut at the first space, keep the digits."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    digits = F.regexp_replace(F.substring_index(trimmed, " ", 1), "[^0-9]", "")
    return F.when(digits != F.lit(""), digits.try_cast("bigint"))


def half_even_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half-even to 2 places, exactly, as DOUBLE; null for 0 or null.

    Both counts are non-negative; the rounding is done in integers, so no tie is misjudged.
    """
    scaled = part.cast("bigint") * F.lit(10000)
    den = whole.cast("bigint")
    safe_den = F.when(den > 0, den)
    remainder = F.pmod(scaled, safe_den)
    quotient = ((scaled - remainder) / safe_den).cast("bigint")
    twice = remainder * 2
    bump = F.when(twice > safe_den, 1).when((twice == safe_den) & (F.pmod(quotient, F.lit(2)) == 1), 1).otherwise(0)
    return F.when(den > 0, (quotient + bump).cast("decimal(38,0)") / F.lit(100)).cast("double")
