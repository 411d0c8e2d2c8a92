"""DataFrame operators: star-schema construction, dense keys, clock rules,
calendars, data-quality audits and approximate aggregates."""
