"""The warehouse star schema: table definitions, transformations and query views."""
