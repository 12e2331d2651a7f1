"""Message labels as built-in column expressions (JVM-side, whole-stage codegen).

Rules are first-match-wins ``CASE`` chains.  A NULL operand makes its rule not
apply, so NULL flags never yield ``MMS``/``Alpha Sender``/``Short Code`` and a
NULL ``flags`` reads as inbound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flag bits the report reads; other bits occur and are ignored.
INBOUND_BIT = 1
MMS_BIT = 512
ALPHA_SENDER_BIT = 2048
SHORT_CODE_BIT = 4096

# Destination countries a report keeps by default (exact text match).
DEFAULT_COUNTRIES = ("US", "CA")

# Label values written into reports.
SUBTOTAL_LABEL = "ALL"
SUBTOTAL_PROVIDER = -99
INGRESS = "ingress"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def has_bit(flags, bit: int) -> Column:
    """True/false when ``flags`` has ``bit`` set; NULL when ``flags`` is NULL."""
    return _col(flags).bitwiseAND(F.lit(bit).cast("bigint")) != 0


# Each rule is one SQL expression: a single call builds the whole CASE chain.


def channel_name(called: str = "called", flags: str = "flags") -> Column:
    """Text before the first ':' of a channel address, else MMS or SMS."""
    c, f = _q(called), _q(flags)
    return F.expr(
        f"CASE WHEN contains({c}, ':') THEN substring_index({c}, ':', 1) "
        f"WHEN ({f} & {MMS_BIT}L) != 0 THEN 'MMS' ELSE 'SMS' END"
    )


def sender_type(
    called: str = "called", flags: str = "flags", from_type: str = "from_type", from_category: str = "from_category"
) -> Column:
    """Channel Number, Alpha Sender, Short Code, Toll Free or Long Code."""
    c, f = _q(called), _q(flags)
    return F.expr(
        f"CASE WHEN contains({c}, ':') THEN 'Channel Number' "
        f"WHEN ({f} & {ALPHA_SENDER_BIT}L) != 0 THEN 'Alpha Sender' "
        f"WHEN ({f} & {SHORT_CODE_BIT}L) != 0 THEN 'Short Code' "
        f"WHEN {_q(from_type)} = 'LC' AND {_q(from_category)} = 'TF' THEN 'Toll Free' "
        "ELSE 'Long Code' END"
    )


def direction(flags: str = "flags") -> Column:
    """``outbound`` when the inbound bit is clear, anything else ``inbound``."""
    return F.expr(f"CASE WHEN ({_q(flags)} & {INBOUND_BIT}L) = 0 THEN 'outbound' ELSE 'inbound' END")


def is_outbound(flags: str = "flags") -> Column:
    """Null-safe predicate matching ``direction(...) == 'outbound'``."""
    return F.expr(f"coalesce(({_q(flags)} & {INBOUND_BIT}L) = 0, false)")


def with_labels(df, provider_source: str = "provider_id"):
    """Add the report's label columns: channel, sender type, direction, provider."""
    return df.withColumns(
        {
            "channel_name": channel_name(),
            "phone_number_type": sender_type(),
            "in_out": direction(),
            "provider": F.col(provider_source),
            "ingress_egress": F.lit(INGRESS),
        }
    )


def decoded_flags(flags="flags") -> dict[str, Column]:
    """The four report bits as named booleans (all NULL when flags is NULL)."""
    return {
        "is_inbound": has_bit(flags, INBOUND_BIT),
        "is_mms": has_bit(flags, MMS_BIT),
        "is_alpha_sender": has_bit(flags, ALPHA_SENDER_BIT),
        "is_short_code": has_bit(flags, SHORT_CODE_BIT),
    }
