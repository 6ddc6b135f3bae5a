"""DataFrame-to-DataFrame transformations.

Operators work on three schemas:

* ``records`` have the XML of one page in ``page_xml``;
* ``articles`` have ``aid``, ``title`` and a ``revisions`` array of ``(rid, contributor, ts)``;
* flat ``revisions`` have one row per revision, with hidden contributors stored as ``''``.

Names are compared exactly, years and days are in UTC unless a ``zone`` is given, and duplicate rows
are counted unless an operator documents otherwise. Plain windows are used only where partitions are
bounded, typically by the calendar; all others go through ``revloom.skew``. Operators that use it
eagerly sample the key columns to detect hot keys when called.
"""
