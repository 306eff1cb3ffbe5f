"""Reports and checks: functions from a Marketplace bundle to a lazy DataFrame."""
