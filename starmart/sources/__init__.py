"""Reading, conforming, storing and publishing tables: extracts, current rows, defaults and
types, the versioned table store and catalog namespaces."""
