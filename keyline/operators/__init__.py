"""DataFrame operators for keyed logs, changelog tables, joins, windows and routing."""
