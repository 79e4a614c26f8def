"""Each published table and report, wired from the landed tables under a root folder.

Every public function here takes ``(spark, root)`` (plus optional parameters) and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""
