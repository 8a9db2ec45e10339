"""Main content extraction: ``dom`` parses web pages, ``features`` computes node features, ``extractor`` selects text."""
