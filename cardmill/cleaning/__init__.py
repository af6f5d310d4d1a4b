"""The three cleaning profiles (rules, warehouse, generic), which intentionally behave differently."""
