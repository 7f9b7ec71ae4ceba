"""Models trained on a labelled ledger. Each can be saved, loaded and applied to new statements."""
