"""Word n-gram operators for a text corpus with ``source`` and ``text`` columns."""
