"""DataFrame transformations for the reconciliation and its audits."""
