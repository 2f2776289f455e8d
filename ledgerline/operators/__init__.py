"""DataFrame building blocks: quality rules, the summary, routing, validation, sketches and graph components."""
