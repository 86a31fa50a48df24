"""DataFrame operators: conforming, quality rules, reports and audits."""
