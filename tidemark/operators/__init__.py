"""DataFrame operators: windows, window-closing flags, ordered scans, lateness rules,
joins, patterns, sessions, timers, user aggregates and per-task lifecycles."""
