"""Document search: text matching, exact filters, sorting, pagination, facets and relevance."""
