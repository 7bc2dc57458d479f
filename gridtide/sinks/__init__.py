"""Output sinks: published releases, scratch tables and relational databases."""
