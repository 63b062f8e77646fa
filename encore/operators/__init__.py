"""DataFrame-to-DataFrame operators: joins, dedup, ordered scans and the star builders."""
