"""Cross-domain plans covering billing and finance."""
