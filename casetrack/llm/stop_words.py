"""Stop word lists by language: the most common function words, expected in any natural prose."""

STOP_WORDS = {
    "de": (
        "als auch auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von "
        "zu"
    ).split(),
    "en": (
        "a and are as at be by for from have in is it not of on that the this to was with"
    ).split(),
    "es": "a al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": (
        "à au avec dans de des du en est et il la le les par pas pour que qui sur un une"
    ).split(),
}
