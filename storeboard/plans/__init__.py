"""Query plans: KPIs, reports, planning, feed shaping and table loads."""
