"""Cleaners for the raw feeds. Each one, such as `NAV.clean(raw)`, takes and returns DataFrames and writes nothing."""

from fundlake.cleaning.nav import NavCleaner
from fundlake.cleaning.performance import PerformanceCleaner
from fundlake.cleaning.transactions import TransactionCleaner

NAV = NavCleaner()
TRANSACTIONS = TransactionCleaner()
PERFORMANCE = PerformanceCleaner()

CLEANERS = (NAV, TRANSACTIONS, PERFORMANCE)
