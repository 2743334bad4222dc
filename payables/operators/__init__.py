"""DataFrame operators: context, movements, ledger, settlement and aging."""
