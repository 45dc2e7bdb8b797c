"""DataFrame -> DataFrame operators; each works on tables and on streams
unless its docstring says otherwise."""
