-- Reference answer: the three costliest rubric findings of each prompt, ranked.
WITH /*SCORECARDS*/,
f AS (SELECT prompt_id, list_sort(list_filter([
    CASE WHEN action = 0 THEN {'np': -(7), 'pos': 1, 'issue': 'action', 'dimension': 'clarity', 'points': 7} END,
    CASE WHEN target = 0 THEN {'np': -(3), 'pos': 1, 'issue': 'target', 'dimension': 'clarity', 'points': 3} END,
    CASE WHEN scope = 0 THEN {'np': -(2), 'pos': 1, 'issue': 'scope', 'dimension': 'clarity', 'points': 2} END,
    CASE WHEN vague = 1 THEN {'np': -(2), 'pos': 1, 'issue': 'vague', 'dimension': 'clarity', 'points': 2} END,
    CASE WHEN terse = 1 THEN {'np': -(2), 'pos': 1, 'issue': 'terse', 'dimension': 'clarity', 'points': 2} END,
    CASE WHEN persona = 0 THEN {'np': -(7), 'pos': 2, 'issue': 'persona', 'dimension': 'context', 'points': 7} END,
    CASE WHEN domain = 0 THEN {'np': -(4), 'pos': 2, 'issue': 'domain', 'dimension': 'context', 'points': 4} END,
    CASE WHEN audience = 0 THEN {'np': -(3), 'pos': 2, 'issue': 'audience', 'dimension': 'context', 'points': 3} END,
    CASE WHEN source_cue = 0 THEN {'np': -(2), 'pos': 2, 'issue': 'source', 'dimension': 'context', 'points': 2} END,
    CASE WHEN background = 0 THEN {'np': -(1), 'pos': 2, 'issue': 'background', 'dimension': 'context', 'points': 1} END,
    CASE WHEN fmt = 0 THEN {'np': -(6), 'pos': 3, 'issue': 'fmt', 'dimension': 'specificity', 'points': 6} END,
    CASE WHEN structure = 0 THEN {'np': -(3), 'pos': 3, 'issue': 'structure', 'dimension': 'specificity', 'points': 3} END,
    CASE WHEN cap = 0 THEN {'np': -(3), 'pos': 3, 'issue': 'cap', 'dimension': 'specificity', 'points': 3} END,
    CASE WHEN exclusion = 0 THEN {'np': -(3), 'pos': 3, 'issue': 'exclusion', 'dimension': 'specificity', 'points': 3} END,
    CASE WHEN tone = 0 THEN {'np': -(3), 'pos': 3, 'issue': 'tone', 'dimension': 'specificity', 'points': 3} END,
    CASE WHEN filler > 0 THEN {'np': -(least(13, 2 * filler)), 'pos': 4, 'issue': 'filler', 'dimension': 'efficiency', 'points': least(13, 2 * filler)} END,
    CASE WHEN terse = 1 THEN {'np': -(14), 'pos': 4, 'issue': 'terse', 'dimension': 'efficiency', 'points': 14} END,
    CASE WHEN steps = 0 THEN {'np': -(4), 'pos': 5, 'issue': 'steps', 'dimension': 'alignment', 'points': 4} END,
    CASE WHEN example = 0 THEN {'np': -(3), 'pos': 5, 'issue': 'example', 'dimension': 'alignment', 'points': 3} END,
    CASE WHEN list_item = 0 THEN {'np': -(3), 'pos': 5, 'issue': 'list_item', 'dimension': 'alignment', 'points': 3} END,
    CASE WHEN greatest(xml_tag, md_header, label_line) = 0 THEN {'np': -(3), 'pos': 5, 'issue': 'delimiter', 'dimension': 'alignment', 'points': 3} END,
    CASE WHEN terse = 1 THEN {'np': -(5), 'pos': 5, 'issue': 'terse', 'dimension': 'alignment', 'points': 5} END], lambda x: x IS NOT NULL)) AS l FROM scorecards),
u AS (SELECT prompt_id, unnest(l[1:3]) AS x, generate_subscripts(l[1:3], 1) AS rank FROM f)
SELECT prompt_id, CAST(rank AS INT) AS rank, x.dimension AS dimension, x.issue AS issue, CAST(x.points AS INT) AS points FROM u
