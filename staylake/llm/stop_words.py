"""Stop words, whose density is used to distinguish prose from lists and labels."""

# Common articles, pronouns, prepositions, conjunctions and auxiliary verbs of each language.
_BY_LANGUAGE = {
    "en": """a about after all also an and any are as at be been but by can could did do for from
        had has have he her his how i if in into is it its more no not of on one or our out she so
        some than that the their them then there these they this to up was we were what when which
        who will with would you your""",
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem
        einen einer er es für hat haben ich ihr im in ist kann man mit nach nicht noch nur oder sein
        sich sie sind so über um und von vor war was wenn werden wie wir wird zu zum zur""",
    "fr": """à au aux avec ce ces cette comme dans de des du elle en est et été être il ils je la le
        les leur mais ne nous on ont ou par pas plus pour que qui sa sans se ses son sont sur tout
        un une vous y""",
    "es": """a al como con de del desde el en entre es esta este está fue ha han hay la las le lo
        los más muy no o para pero por porque que se ser si sin sobre son su sus también un una y
        ya""",
}
STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
