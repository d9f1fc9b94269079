WITH {{staged_verdicts}}
SELECT record_id, verdict, if(verdict = 'ok', v.ip, NULL) AS ip,
       if(verdict = 'ok', v.url, NULL) AS url
FROM verdicts v
