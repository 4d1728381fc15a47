"""Stop word lists for English, German, French and Spanish."""

# Articles and forms of "to be" and "to have", which indicate prose and are rare in navigation menus.
ANCHOR_WORDS = frozenset("""
    a an are be been had has have is the was were
    das dem den der des die ein eine einem einen einer hat ist sind war
    des du est la le les ont sont un une était
    el es está ha la las los son un una
    """.split())

# The anchor words, plus prepositions, conjunctions and pronouns that carry no topical information.
STOP_WORDS = ANCHOR_WORDS | frozenset("""
    and as at but by for from in it not of on or that this to with
    als auch auf aus bei für im in mit nicht oder sich und von zu
    au aux avec ce dans de en et il ne ou par pas pour que qui sur à
    al como con de del en lo no o para por que se su y
    """.split())
