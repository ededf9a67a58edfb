"""DataFrame-to-DataFrame operators over transaction tables.

Analytical operators take ``by``, the grouping columns: ``["account_id"]`` by
default, ``[]`` for one ledger. A NULL key is a group of its own, as in SQL.
"""
