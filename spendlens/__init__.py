"""spendlens: Spark-native analytics for personal-finance transactions.

Transactions are cleaned, categorised and rolled up with the DataFrame API;
every analytical operator takes ``by`` grouping columns so one call answers
for a single ledger (``by=[]``) or for every account in parallel
(``by=["account_id"]``, the default).
"""

__version__ = "0.1.0"
