"""Jobs that store tables for others to read: statements, cube, peer ranks, merchants, currencies and masked copies.

Each job writes below ``root``, by default a fresh folder in the session's
shared checkpoint folder, and returns what its readers see.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import published
from spendlens.operators.keys import join_on
from spendlens.plans.stored import ACCOUNT_TABLES
from spendlens.session import new_workspace
from spendlens.sources.release import Release
from spendlens.sources.storage import read_latest, write_version
from spendlens.sources.tables import read_ledger, read_table


def account_statements(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write all monthly statements, one folder a month, each account's lines together and in order."""
    root = root or new_workspace(spark, "statements")
    lines = published.statement_lines(read_ledger(spark, tables_dir))
    write_version(lines, root, partition_by=["statement_month"], sort_by=["account_id", "line"])
    return read_latest(spark, root, lines.schema).select(*lines.columns)


def spending_cube(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store platform-wide spending with every subtotal, sorted so that a lookup by ``grouped_by`` reads few row groups."""
    root = root or new_workspace(spark, "spending-cube")
    write_version(published.spending_cube(read_ledger(spark, tables_dir)), root, sort_by=["grouped_by", *published.CUBE_DIMENSIONS])
    return read_latest(spark, root)


def peer_spending_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each account's spending per category stands among accounts of the same persona."""
    return published.peer_spending_rank(read_ledger(spark, tables_dir), read_table(spark, tables_dir, "accounts"))


def resolve_merchants(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each transaction with its directory merchant; texts that match nothing are listed with their rows at ``root``/unmatched."""
    root = root or new_workspace(spark, "merchants")
    ledger = read_ledger(spark, tables_dir)
    write_version(published.resolved_merchant_texts(ledger, read_table(spark, tables_dir, "merchants")), f"{root}/texts")
    texts = read_latest(spark, f"{root}/texts")
    write_version(texts.where("merchant_id is null").select("merchant", "row_count"), f"{root}/unmatched")
    return (ledger.select("tx_id", "merchant").join(texts, "merchant", "left")
            .select("tx_id", "merchant", "merchant_id", "merchant_name"))


def normalize_currencies(ledger: DataFrame, accounts: DataFrame, rates: DataFrame, root: str) -> DataFrame:
    """Store all transactions in their account's base currency; currencies without a rate are listed at ``root``/unpriced."""
    spark = ledger.sparkSession
    write_version(published.converted_amounts(ledger, accounts, rates), f"{root}/converted")
    converted = read_latest(spark, f"{root}/converted")
    write_version(published.currencies_without_rate(converted, rates), f"{root}/unpriced")
    return converted


PLACES_AND_MEMOS = ("description", "city", "state", "home_city", "home_state")


def token(value: str, secret: str) -> Column:
    """HMAC-SHA-256 of a text column under ``secret``, in hex; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def masked_release(spark: SparkSession, tables_dir: str, secret: str | None = None, root: str | None = None) -> DataFrame:
    """Publish copies of all tables with account data, ids replaced by tokens and places and memos left out.

    Equal ids have equal tokens in all tables and in every release made with the
    same ``secret``, which is never written; by default it is random, so that
    the release can't be joined with others. Raises, and publishes nothing,
    when an id column still holds an original id. Returns the masked ledger.
    """
    secret, release, masked = secret or secrets.token_hex(32), Release(spark, root or new_workspace(spark, "masked")), {}
    if not secret.strip():
        raise ValueError("the secret is blank")
    for name in ACCOUNT_TABLES:
        table = read_table(spark, tables_dir, name)
        ids = {c: f"{c.removesuffix('_id')}_token" for c in ("tx_id", "account_id") if c in table.columns}
        masked[name] = release.write(name, table.select(
            *[token(c, secret).alias(t) for c, t in ids.items()],
            *[c for c in table.columns if c not in ids and c not in PLACES_AND_MEMOS]))
        for column, new in ids.items():
            if not join_on(masked[name].select(F.col(new).alias(column)).dropna(), table.select(column).distinct(), [column]).isEmpty():
                raise RuntimeError(f"{name} still holds original values of {column}")
    release.publish()
    return masked["ledger"]
