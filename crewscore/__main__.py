from crewscore.cli import main

main()
