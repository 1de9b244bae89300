"""Synthetic notes with multi-word noun phrases and proper names manually annotated in brackets.

This is an evaluation set; do not use it to tune a tagger.
"""

ANNOTATED_NOTES = [
    "[Cracked lens] on the [emergency light] in the [west stairwell].",
    "The [exit sign] near the [loading dock] flickered during the [annual test].",
    "[Faded date code] on the [spare battery]; ordered a [new label].",
    "The [tamper switch] by the [pump room] was disconnected.",
    "Found [heavy rust] on the [valve stem] in the [riser closet].",
    "The [smoke detector] in the [staff kitchen] sounded during the night.",
    "Cleaned the [dirty chamber] and tightened the [loose terminal].",
    "Recommend a [wire guard] for the [horn strobe] in the [storage cage].",
    "The [control panel] displayed a [ground fault] on the [speaker circuit].",
    "[Stacked boxes] obstructed the [pull station] near the [rear exit].",
    "Replaced the [blown fuse] in the [battery charger].",
    "The [pressure gauge] leaked after the [flow test].",
    "The [wall bracket] in the [server room] is corroded.",
    "Tested the [duct detector] and checked the [roof hatch].",
    "Needs a [new gasket], see [work order] 4471.",
    "The [phone line] to the dialer was cut.",
    "[Insect nest] in the [detector housing] at the [elevator shaft].",
    "Swapped for [Orvexa] model 12 after a [false alarm].",
    "The [heat detector] in the [boiler room] has a [damaged base].",
    "Secured the [damaged cable] behind the [reception counter].",
    "The [power supply] stopped during the [load test].",
    "Quoted a [protective cover] for the [extinguisher cabinet].",
    "The [waterflow switch] has a [slow response].",
    "Inspected the [relay module] and adjusted the [low voltage].",
]
