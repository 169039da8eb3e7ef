"""Intermediate tables in the cluster's shared checkpoint folder, under the name that the text operators use."""

from ledgerkit.session import stored

__all__ = ["stored"]
