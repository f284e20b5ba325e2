SELECT ordinal, seg_key, rtrim(t[3:], ' ') AS body FROM ({{parts/records p5_tape 350}})
